"""Tests for Merkle trees: parity with a reference implementation and locating edits by diffing."""

import random
import re

from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from haulview.llm.merkle import (
    LEVELS,
    PARAGRAPHS_PER_SECTION,
    compare_trees,
    merkle_tree,
)
from tests.llm.corpora import edge_case_documents


def reference_merkle_root(text):
    sections, section_ended = [], True
    for paragraph in re.findall(r"[^\n]*\n+|[^\n]+", text or ""):
        sentences = filter(None, re.split(r"(?<=[.!?] )", paragraph))
        digest = xxh3_128_digest(
            b"".join(xxh3_128_digest(s.encode()) for s in sentences), 1
        )
        if section_ended or paragraph.startswith("#"):
            sections.append(b"")
        sections[-1] += digest
        section_ended = (
            paragraph.endswith("\n\n") or digest[0] % PARAGRAPHS_PER_SECTION == 0
        )
    return xxh3_128_digest(b"".join(xxh3_128_digest(s, 2) for s in sections), 3).hex()


def test_roots_match_reference_and_are_unique_per_text(documents):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("añ🚚.. #\n\n", k=rng.randrange(30))) for _ in range(2000)
    ]
    rows = [*enumerate(texts), *edge_case_documents()]
    actual = documents(rows).select("text", merkle_tree("text").alias("tree")).collect()
    assert len(actual) == len(rows)
    for text, tree in actual:
        assert tree.root == reference_merkle_root(text)
        assert {sum(tree[level].lengths) for level in LEVELS} == {len(text or "")}
    assert len({tree.root for _, tree in actual}) == len(
        {text or "" for _, text in rows}
    )
    assert documents([]).select(merkle_tree("text")).collect() == []


def test_compare_trees_locates_edits(spark):
    intro, end = "# Año\nFirst. Second.\n\n", "# End\nLast words.\n"
    cases = [
        (
            f"{intro}So. Older. Yes!\n{end}",
            f"{intro}So. Ñew. Yes!\n{end}",
            ["Older. "],
            ["Ñew. "],
        ),
        (
            intro + end,
            f"{intro}Put in.\nAnd this.\n{end}",
            [],
            ["Put in.\nAnd this.\n"],
        ),
        ("A. B. C. D", "X. B. Y. D", ["A. ", "C. "], ["X. ", "Y. "]),
        ("Again.\n" * 3, "Again.\n", ["Again.\n" * 2], []),
        (intro + end, end + intro, [], []),
        ("same", "same", [], []),
        ("this", "that", ["this"], ["that"]),
        (None, "", [], []),
        (None, "new", [], ["new"]),
    ]
    pairs_df = spark.createDataFrame(
        [case[:2] for case in cases], ["old", "new"]
    ).coalesce(1)
    trees_df = pairs_df.select(
        F.when(F.isnotnull("old"), merkle_tree("old")).alias("old"),
        merkle_tree("new").alias("new"),
    )
    actual = trees_df.select(compare_trees("old", "new")).collect()
    for (old, new, removed, added), (diff,) in zip(cases, actual, strict=True):
        assert [old[start:stop] for start, stop in diff.removed] == removed
        assert [new[start:stop] for start, stop in diff.added] == added
        assert diff.likeness == 1 - len("".join(removed + added)) / (
            len((old or "") + new) or 1
        )
