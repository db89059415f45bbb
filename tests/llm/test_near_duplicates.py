"""Tests for near-duplicate grouping against brute-force pairwise Jaccard similarity."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from haulview.llm import near_duplicates
from haulview.llm.minhash import CirculantMinHash, ShingleSets, band_keys
from haulview.llm.near_duplicates import (
    SimilarityConfig,
    narrow_units,
    near_duplicate_groups,
)
from tests.llm.corpora import (
    sorted_tuples,
    ascii_lower,
    edge_case_documents,
    random_text,
    split_words,
)


def shingles(text):
    words = split_words(ascii_lower(text))
    return (
        {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force(rows, threshold_pct):
    sets = [shingles(text) for _, text in rows]
    groups = [{n} for n in range(len(rows))]
    for a, b in itertools.combinations(range(len(rows)), 2):
        overlap = len(sets[a] & sets[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(sets[a]) + len(sets[b]) - overlap
        ):
            for member in (merged := groups[a] | groups[b]):
                groups[member] = merged
    for (doc_id, _), doc_shingles, group in zip(rows, sets, groups, strict=True):
        component_id = min({rows[n][0] for n in group} - {None}, default=None)
        yield doc_id, len(doc_shingles), component_id, component_id == doc_id


def apply_random_edits(text, seed, n_edits):
    words, rng = text.split(), random.Random(seed)
    for edit in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{seed}-{edit}"
    return " ".join(words)


def numbered_words(prefix, start, stop):
    return " ".join(f"{prefix}{n}" for n in range(start, stop))


def test_signature_is_minimum_under_each_circular_shift_of_permutation():
    minhash = CirculantMinHash(length=20, places=64)
    sets = ShingleSets.of(pa.array([random_text(1, 9), random_text(2, 3000)]), 5)
    for index, signature in enumerate(minhash.signatures(sets)):
        slots = minhash.scatter[sets.part(index, index + 1).hashes % 64]
        assert signature.tolist() == [
            np.roll(minhash.circle, -k)[slots].min() for k in range(20)
        ]


def test_collision_rates_at_threshold_match_lsh_banding_assumptions():
    config = SimilarityConfig(85)
    texts = [
        numbered_words(f"p{pair}-", 0, length)
        for pair in range(2000)
        for length in (89, 104)
    ]
    minhash = CirculantMinHash(config.bands * config.band_size)
    signatures = minhash.signatures(ShingleSets.of(pa.array(texts), 5))
    keys = band_keys(signatures, config.bands)
    assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(
        0.85, abs=0.005
    )
    assert (keys[::2] == keys[1::2]).mean() == pytest.approx(0.85**4, abs=0.01)
    assert (keys[::2] == keys[1::2]).sum(axis=1).min() >= config.agreeing_bands


def test_overlaps_are_exact():
    texts = [apply_random_edits(random_text(n % 3, 900), n, n) for n in range(90)] + [
        "a b",
        "A  b",
        "a b a b a b",
    ]
    sets = [shingles(text) for text in texts]
    overlaps = ShingleSets.of(pa.array(texts), 5).overlaps()
    assert overlaps.tolist() == [[len(left & right) for right in sets] for left in sets]


def test_groups_match_brute_force_when_every_bucket_is_split(documents):
    base = random_text(1, 150)
    passage = random_text(2, 100)
    texts = [
        *(apply_random_edits(base, seed, seed % 6) for seed in range(200)),
        *(f"{passage} {random_text(seed, 5 + seed % 40)}" for seed in range(300, 400)),
        *(numbered_words("chain", start, start + 100) for start in range(0, 300, 6)),
        *(numbered_words("tie", 0, length) for length in (21, 24)),
        *(numbered_words("short", 0, length) for length in (88, 103)),
        "Two Words",
        "two\nwords",
        "two words more",
        "Ñ a",
        "ñ a",
        random_text(911, 60),
    ]
    random.Random(0).shuffle(texts)
    rows = [*enumerate(texts, start=-5), *edge_case_documents()]
    actual = near_duplicate_groups(
        documents(rows), SimilarityConfig(85, block_shingles=3000)
    ).collect()
    assert sorted_tuples(actual) == sorted_tuples(brute_force(rows, 85))


def test_templated_pages_need_few_probes_without_losing_matches(documents, monkeypatch):
    template = numbered_words("template", 0, 104)
    probes = set()
    texts = [
        f"{template} {numbered_words(f'page{page}-', 0, 12)}" for page in range(400)
    ]
    texts += [
        f"{template} {numbered_words(f'page{page}-', 0, 13)}" for page in range(3)
    ]
    texts += [
        f"{template} {numbered_words(f'long{page}-', 0, 20)}" for page in range(200)
    ]

    def narrow_units_spy(*args):
        narrowed_df = narrow_units(*args)
        probes.update(row.node for row in narrowed_df.where("probe").collect())
        return narrowed_df

    monkeypatch.setattr(near_duplicates, "narrow_units", narrow_units_spy)
    rows = list(enumerate([*texts, numbered_words("template", 0, 90)]))
    actual = near_duplicate_groups(
        documents(rows), SimilarityConfig(85, block_shingles=3000)
    ).collect()
    assert sorted_tuples(actual) == sorted_tuples(brute_force(rows, 85))
    assert sum(not row.kept for row in actual) == 3
    assert 0 < len(probes) <= 7


def test_narrow_units_keeps_a_probe_for_every_match_including_at_threshold(spark):
    sizes = list(itertools.product(range(30, 44), range(8), range(8)))
    texts, units, matching_units = [], [], set()
    for unit, (overlap, *suffix_lengths) in enumerate(sizes):
        for node, suffix_length in enumerate(suffix_lengths, start=2 * unit):
            parts = numbered_words(f"unit{unit}-", 0, overlap + 4), numbered_words(
                f"node{node}-", 0, suffix_length
            )
            texts.append((node, " ".join(parts)))
            units.append((unit, node, True, overlap + suffix_length, 0.1))
        if 100 * overlap >= 85 * (overlap + sum(suffix_lengths)):
            matching_units.add(unit)
    narrowed = narrow_units(
        spark.createDataFrame(units, ["unit", "node", "probe", "n_shingles", "share"]),
        spark.createDataFrame(texts, ["node", "text"]),
        SimilarityConfig(85),
    ).collect()
    node_counts = Counter(row.unit for row in narrowed)
    assert {
        unit for unit, n_nodes in node_counts.items() if n_nodes == 2
    } == matching_units
    assert {row.unit for row in narrowed if row.probe} >= matching_units
    assert sizes.index((34, 3, 3)) in matching_units


def test_empty_input_returns_no_groups(documents):
    actual = near_duplicate_groups(documents([]))
    assert (actual.columns, actual.count()) == (
        ["doc_id", "n_shingles", "component_id", "kept"],
        0,
    )


@pytest.mark.parametrize("percent", [0, 101])
def test_rejects_out_of_range_threshold(percent):
    with pytest.raises(ValueError):
        SimilarityConfig(percent)
