"""Tests for the vectorized batch helpers against their plain Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from haulview.llm import tasks, word_cache
from haulview.llm.spans import Spans
from haulview.llm.words import Words, hash_words, window_hashes
from tests.llm.corpora import ascii_lower, split_words

TEXTS = st.lists(st.none() | st.text("aAbÀ\0 \n\x1c", max_size=40), max_size=5)


def same_grouping(left, right):
    return len(set(left)) == len(set(right)) == len(set(zip(left, right, strict=True)))


@settings(database=None, deadline=None)
@given(TEXTS)
def test_tokenization_matches_regex_and_hashes_match_only_for_equal_words(texts):
    words = Words.split(pa.array(["skipped", *texts], pa.string())[1:], lower=True)
    expected = [split_words(ascii_lower(text)) for text in texts]
    tokens = words.spellings()
    assert words.counts.tolist() == [len(doc_words) for doc_words in expected]
    assert tokens.to_pylist() == [
        word.encode() for doc_words in expected for word in doc_words
    ]
    assert same_grouping(tokens.to_pylist(), words.hashes().tolist())
    assert hash_words(tokens).tolist() == words.hashes().tolist()


def test_long_word_hash_depends_on_every_byte():
    variants = [
        b"a" * position + b"b" + b"a" * (99 - position) for position in range(100)
    ]
    assert len(set(hash_words(pa.array(variants)))) == 100


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 1), max_size=60), st.integers(1, 12))
def test_window_hashes_match_only_for_equal_windows(values, width):
    windows = [
        tuple(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    assert same_grouping(
        windows, window_hashes(np.array(values, np.uint64), width).tolist()
    )


def test_memoized_results_are_correct_after_cache_overflow(monkeypatch):
    monkeypatch.setattr(word_cache, "MAX_WORDS", 16)
    miss_counts = []
    cached_identity = word_cache.MemoizedWordFunction(
        lambda words: miss_counts.append(len(words)) or words
    )
    vocabulary = [
        b"a" * length + suffix for length in range(20) for suffix in (b"\0", b"b")
    ]
    rng = np.random.default_rng(0)
    for _ in range(50):
        words = pa.array(
            [vocabulary[index] for index in rng.integers(len(vocabulary), size=9)]
        )
        assert cached_identity(words).equals(words)
    for _ in range(3):
        cached_identity(pa.array([b"again"] * 5))
    assert miss_counts[-1] == 0


def test_spans_merge_within_a_text_but_not_across_texts():
    text_indices, starts, stops = np.array(
        [[2, 0, 3], [0, 4, 6], [0, 0, 4], [0, 7, 9], [0, 1, 2]]
    ).T
    merged = Spans(3, text_indices, starts, stops).merged()
    assert merged.to_arrow().to_pylist() == [
        [{"start": 0, "stop": 6}, {"start": 7, "stop": 9}],
        [],
        [{"start": 0, "stop": 3}],
    ]
    assert merged.covered().tolist() == [8, 0, 3]


def test_tree_aggregation_sums_vectors_across_multiple_levels(spark, monkeypatch):
    monkeypatch.setattr(tasks, "FAN_IN", 2)

    def count_and_sum(batches):
        return sum(
            (np.array([len(b), b["id"].to_numpy().sum()]) for b in batches), np.zeros(2)
        )

    total = tasks.sum_over_partitions(spark.range(0, 100, 1, 3), count_and_sum, 2)
    assert total.tolist() == [100, 4950]
