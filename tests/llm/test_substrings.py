"""Tests for substring deduplication against a brute-force count of every word window."""

import itertools
import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from haulview.llm.seeds import Anchors, MatchLengths
from haulview.llm.substrings import remove_repeats
from haulview.llm.words import Words
from tests.llm.corpora import (
    assert_other_columns_preserved,
    sorted_tuples,
    edge_case_documents,
    random_text,
    split_words,
)


def windows(words, width):
    return [
        " ".join(words[start : start + width])
        for start in range(len(words) - width + 1)
    ]


def brute_force(rows, width):
    window_counts = Counter(
        window for _, text in rows for window in windows(split_words(text), width)
    )
    for doc_id, text in rows:
        words = split_words(text)
        starts = [
            n
            for n, window in enumerate(windows(words, width))
            if window_counts[window] > 1
        ]
        removed = {start + offset for start in starts for offset in range(width)}
        bounds = sorted(removed ^ {position + 1 for position in removed})
        remaining_words = [
            word for position, word in enumerate(words) if position not in removed
        ]
        yield doc_id, len(words), len(removed), list(
            zip(bounds[::2], bounds[1::2], strict=True)
        ), remaining_words


def extract_dedup_results(rows):
    return sorted_tuples(
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            list(map(tuple, row.repeats)),
            split_words(row.text),
        )
        for row in rows
    )


@settings(database=None, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from("abc"), max_size=30), max_size=4),
    st.integers(1, 6),
)
def test_each_window_has_one_content_defined_anchor(texts, seed_words):
    words = Words.split(pa.array(map(" ".join, texts), pa.string()))
    flat_words = sum(texts, [])
    anchors = Anchors.winnow(words, words.hashes(), MatchLengths(6, seed_words))
    anchor_by_window, starts = {}, []
    for seed_hash, position, first, last in zip(
        anchors.seed, anchors.position, anchors.first, anchors.last, strict=True
    ):
        for start in range(first, last + 1):
            anchor = (seed_hash, position - start)
            assert 0 <= position - start <= 6 - seed_words
            assert (
                anchor_by_window.setdefault(
                    tuple(flat_words[start : start + 6]), anchor
                )
                == anchor
            )
            starts.append(start)
    assert starts == words.windows(6)[1].tolist()


@pytest.mark.parametrize(("seed_words", "max_group"), [(3, 2000), (5, 12)])
def test_partially_overlapping_repeats_match_brute_force(
    documents, seed_words, max_group
):
    rng = random.Random(0)
    rows = [(n, " ".join(rng.choices("abc", k=rng.randrange(50)))) for n in range(300)]
    actual = remove_repeats(documents(rows), 10, seed_words, max_group).collect()
    assert extract_dedup_results(actual) == sorted_tuples(brute_force(rows, 10))
    assert sum(0 < row.n_removed < row.n_words for row in actual) > 100


def test_edge_case_documents_match_brute_force(documents):
    passage = random_text(1, 35)
    texts = [
        f"  Before.\n{passage}\nAfter  it. ",
        "Then " + passage.replace(" ", "\t\r\n") + " ",
        f"other {passage.upper()}",
        *(f"{n} {random_text(2, 34)} {n}" for n in range(2)),
        f"{random_text(3, 40)} between {random_text(3, 40)}",
        "la " * 35,
        "lo " * 36,
        "start " + "tick tock " * 3000 + "stop",
        *itertools.repeat("short copy", 2),
    ]
    rows = [*enumerate(texts), *edge_case_documents()]
    actual = remove_repeats(documents(rows), 35).collect()
    assert extract_dedup_results(actual) == sorted_tuples(brute_force(rows, 35))
    text_by_id = {row.doc_id: row.text for row in actual}
    assert (text_by_id[0], text_by_id[1], text_by_id[8]) == (
        "  Before.\nAfter  it. ",
        "Then ",
        "start stop",
    )
    assert {(row.doc_id, row.text) for row in actual if not row.n_removed} <= set(rows)
    assert_other_columns_preserved(actual, "n_words")


def test_empty_input_returns_no_rows(documents):
    assert remove_repeats(documents([])).collect() == []


def test_rejects_seed_longer_than_min_repeat_length(documents):
    with pytest.raises(ValueError):
        remove_repeats(documents([]), min_words=5, seed_words=6)
