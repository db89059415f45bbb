"""Tests for Wu-Manber search and decontamination against a brute-force reference."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from haulview.llm.decontamination import (
    BENCHMARK_CHUNK_BYTES,
    drop_contaminated,
    find_contamination,
)
from haulview.llm.words import Words
from haulview.llm.wu_manber import WuManber
from tests.llm.corpora import (
    assert_other_columns_preserved,
    sorted_tuples,
    ascii_lower,
    edge_case_documents,
    random_text,
)

# The long words share the bytes that get hashed, so only a full comparison distinguishes them.
WORDS = st.sampled_from(["a", "b", "eightlettersx", "eightlettersy"])


def normalized_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force(rows, items, ngram_size):
    items_by_ngram = {}
    for item_id, text in items:
        words = normalized_words(text)
        for start in range(max(len(words) - ngram_size + 1, 1) if words else 0):
            items_by_ngram.setdefault(
                tuple(words[start : start + ngram_size]), set()
            ).add(item_id)
    for doc_id, text in rows:
        words = normalized_words(text)
        hits = set()
        matched_ids = set()
        for length in set(map(len, items_by_ngram)):
            for start in range(len(words) - length + 1):
                if ids := items_by_ngram.get(tuple(words[start : start + length])):
                    hits = hits | set(range(start, start + length))
                    matched_ids = matched_ids | ids
        yield doc_id, len(words), len(hits), sorted(hits), sorted(
            map(str, matched_ids - {None})
        )


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").coalesce(1)


@settings(database=None, deadline=None)
@given(st.integers(1, 7), st.lists(WORDS, min_size=7, max_size=25), st.randoms())
def test_search_matches_brute_force(length, source, rng):
    texts = [
        rng.choices(source, k=size) + source[: size % 9] for size in (0, 1, 5, 150, 17)
    ]
    starts = np.arange(len(source) - length + 1)
    matcher = WuManber(Words.split(pa.array([" ".join(source)])), starts, length)
    words = Words.split(pa.array(map(" ".join, texts)))
    positions, patterns = matcher.search(words)
    counts, origins = matcher.origins(patterns)
    assert sorted(zip(np.repeat(positions, counts), origins, strict=True)) == [
        (offset + position, origin)
        for offset, text in zip(words.offsets[:-1], texts, strict=True)
        for position in range(len(text))
        for origin in starts
        if text[position : position + length] == source[origin : origin + length]
    ]


def test_shifts_skip_most_positions_in_clean_text(monkeypatch):
    matcher = WuManber(Words.split(pa.array([random_text(1, 500)])), np.arange(491), 10)
    visited, slots = [], matcher._slots
    monkeypatch.setattr(
        matcher, "_slots", lambda words, pos: visited.extend(pos) or slots(words, pos)
    )
    matcher.search(Words.split(pa.array([random_text(2, 20_000)])))
    assert len(visited) < 20_000 / 6


@pytest.mark.parametrize("portion_bytes", [BENCHMARK_CHUNK_BYTES, 200])
def test_find_contamination_matches_brute_force(spark, documents, portion_bytes):
    item_words = random_text(1, 30).split()
    items = [
        (9, " ".join(item_words)),
        (10, " ".join(item_words[5:20])),
        (10, "Short: one!"),
        (11, "🚚"),
        *[(12, random_text(908, 12))] * 2,
        (13, "?!"),
        (14, None),
        (None, "nameless item"),
    ]
    rng = random.Random(0)
    texts = [
        *(
            f"x {' '.join(item_words[n : n + rng.randrange(8, 13)])} y"
            for n in range(25)
        ),
        "-_-".join(item_words).replace("b", "B"),
        "a SHORT one, short\none; shorts one",
        "short",
        "one",
        "a nameless item",
    ]
    rows = [*enumerate(texts), *edge_case_documents()]
    actual = find_contamination(
        documents(rows), make_benchmark_df(spark, items), 10, portion_bytes
    )
    actual = actual.collect()
    assert sorted_tuples(
        (
            r.doc_id,
            r.n_words,
            r.n_hit,
            [n for span in r.hits for n in range(*span)],
            r["items"],
        )
        for r in actual
    ) == sorted_tuples(brute_force(rows, items, 10))
    assert_other_columns_preserved(actual, "n_words", "items")


def test_drops_only_contaminated_rows(spark, documents):
    docs = documents([(1, "a leak"), (2, "clean"), (2, "clean"), (None, None)])
    benchmark = make_benchmark_df(spark, [(1, "leak")])
    expected = docs.where("NOT doc_id <=> 1")
    assert sorted_tuples(drop_contaminated(docs, benchmark).collect()) == sorted_tuples(
        expected.collect()
    )
    assert drop_contaminated(docs, make_benchmark_df(spark, [])).count() == 4
    assert drop_contaminated(documents([]), benchmark).count() == 0
