"""Tests for the attention model's math, and for scores against a count-based reference."""

import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from haulview.llm.attention import AttentionModel, ModelShape, context_windows
from haulview.llm.language_model import train_language_model
from haulview.llm.learning import weight_count
from haulview.llm.queries import language_model_scores
from haulview.llm.subwords import EncodedCorpus, SubwordTokenizer, unpack_ids
from haulview.llm.token_classes import PREDECESSORS, TokenTable, cluster, embedding_rows
from tests.llm.corpora import (
    ascii_lower,
    edge_case_documents,
    random_text,
    write_corpus_table,
    build_document_table,
    split_words,
)

SMALL_SHAPE = ModelShape(inputs=6, width=3, classes=4, context=5, stride=3)
END = object()


@pytest.fixture
def model():
    return AttentionModel(
        SMALL_SHAPE,
        np.random.default_rng(0).normal(0, 0.7, weight_count(SMALL_SHAPE.layout)),
    )


def expected_unigram_stats(train_texts, text):
    counts = Counter(
        token for doc in train_texts for token in [*split_words(ascii_lower(doc)), END]
    )
    tokens = [*split_words(ascii_lower(text)), END]
    total = counts.total()
    score = math.fsum(
        math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens
    )
    return len(tokens), sum(counts[token] > 0 for token in tokens), total, score


def assert_unigram_stats(scored_rows, rows, train_texts):
    actual = [
        (r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.base_score)
        for r in scored_rows
    ]
    expected = [
        (doc_id, *expected_unigram_stats(train_texts, text)) for doc_id, text in rows
    ]
    for actual_row, expected_row in zip(
        sorted(actual, key=repr), sorted(expected, key=repr), strict=True
    ):
        assert actual_row == (
            *expected_row[:-1],
            pytest.approx(expected_row[-1], rel=1e-10),
        )


@pytest.mark.parametrize("stride", [1, 3, 5])
def test_overlapping_windows_score_each_position_once_within_its_sequence(stride):
    offsets = np.cumsum([0, *range(1, 15)])
    positions, mask = context_windows(offsets, 5, stride)
    assert positions[mask].tolist() == list(range(offsets[-1]))
    seq_ids = np.searchsorted(offsets, positions, side="right")
    assert (seq_ids == seq_ids[:, :1]).all()
    context_sizes = np.nonzero(mask)[1]
    assert (
        context_sizes
        >= np.minimum(5 - stride, (positions - offsets[seq_ids - 1])[mask])
    ).all()


def test_predictions_are_normalized_and_causal(model):
    inputs = np.arange(11) % 6
    offsets = np.array([0, 11])
    log_probs = np.array(
        [model.log_probabilities(inputs, np.full(11, c), offsets) for c in range(4)]
    )
    assert np.exp(log_probs).sum(axis=0) == pytest.approx(1)
    inputs[7] = 5
    changed = (
        model.log_probabilities(inputs, np.zeros(11, int), offsets) != log_probs[0]
    )
    assert changed.tolist() == [False] * 7 + [True] * 4


def test_gradient_matches_finite_differences(model):
    rng = np.random.default_rng(1)
    inputs = rng.integers(6, size=(3, 5))
    targets = rng.integers(4, size=(3, 5))
    mask = rng.random((3, 5)) < 0.8

    def loss(step):
        perturbed = AttentionModel(SMALL_SHAPE, model.weights + step)
        log_probs = perturbed.log_probabilities(
            inputs.ravel(), targets.ravel(), np.arange(0, 16, 5)
        )
        return -log_probs[mask.ravel()].mean()

    numeric_grad = [
        (loss(step) - loss(-step)) / 2e-6 for step in 1e-6 * np.eye(len(model.weights))
    ]
    assert model.gradient(inputs, targets, mask) == pytest.approx(
        numeric_grad, abs=1e-7
    )


def test_large_batch_gradient_equals_mean_of_window_gradients(model):
    rng = np.random.default_rng(2)
    batch = (
        rng.integers(6, size=(300, 5)),
        rng.integers(4, size=(300, 5)),
        np.ones((300, 5)),
    )
    window_grads = [
        model.gradient(*(array[[n]] for array in batch)) for n in range(300)
    ]
    assert model.gradient(*batch) == pytest.approx(np.mean(window_grads, axis=0))


def test_softmax_does_not_overflow_with_large_weights(model):
    scaled = AttentionModel(SMALL_SHAPE, (1000 * model.weights).astype(np.float32))
    log_probs = scaled.log_probabilities(
        np.arange(11) % 6, np.arange(11) % 4, np.array([0, 11])
    )
    assert np.isfinite(log_probs).all()


def test_token_ids_decode_to_words_followed_by_end_token(ranks):
    tokenizer = SubwordTokenizer(ranks)
    texts = [text for _, text in edge_case_documents()]
    id_to_token = {rank: token for token, rank in ranks.items()} | {
        tokenizer.end: b"\n"
    }
    [packed] = tokenizer.encode(iter([pa.array(["sliced off", *texts])]))
    offsets, ids = unpack_ids(packed[1:], tokenizer.id_type)
    for text, token_ids in zip(texts, np.split(ids, offsets[1:-1]), strict=True):
        decoded = b"".join(map(id_to_token.get, token_ids.tolist())).decode()
        assert decoded == " ".join(["", *split_words(ascii_lower(text))]) + "\n"


def test_clusters_rows_by_predecessor_distribution_regardless_of_frequency():
    counts = np.array([[900, 90, 0], [800, 95, 1], [0, 5, 700], [8, 1, 0], [0, 0, 3]])
    labels = cluster(counts, 2)
    assert (labels == labels[0]).tolist() == [True, True, False, True, False]


def test_within_class_probabilities_sum_to_one(ranks):
    tokenizer = SubwordTokenizer(ranks)
    shape = ModelShape()
    rng = np.random.default_rng(0)
    counts = rng.zipf(1.5, tokenizer.end + 1).astype(float)
    rows = embedding_rows(tokenizer, counts, shape.inputs)
    bigram_counts = rng.poisson(1, (shape.inputs, PREDECESSORS))
    table = TokenTable.from_counts(counts, rows, bigram_counts, shape.classes)
    totals = np.bincount(table.classes, np.exp(table.log_shares))
    assert totals[np.unique(table.classes)] == pytest.approx(1)
    assert np.flatnonzero(table.classes == 0).tolist() == [tokenizer.end]


def test_ordered_held_out_texts_score_higher_than_shuffled(documents, ranks):
    rng = random.Random(0)
    cycle = "one two three four five six seven eight".split()

    def make_ordered_words():
        start = rng.randrange(8)
        return [cycle[(start + step) % 8] for step in range(rng.randrange(150, 300))]

    train_texts = [" ".join(make_ordered_words()) for _ in range(4000)] + [
        random_text(1, 50)
    ]
    corpus = EncodedCorpus.of(documents(enumerate(train_texts)), ranks)
    model = train_language_model(corpus, max_common_words=8)
    ordered = [make_ordered_words() for _ in range(10)]
    shuffled = [rng.sample(words, len(words)) for words in ordered]
    rows = list(enumerate([*map(" ".join, ordered + shuffled), random_text(1, 80)]))
    scored_rows = sorted(
        model.score(EncodedCorpus.of(documents(rows), ranks)).collect()
    )
    per_token_scores = [row.score / row.n_tokens for row in scored_rows]
    assert min(per_token_scores[:10]) > math.log10(1 / 2)
    assert max(per_token_scores[10:]) < math.log10(1 / 8)
    assert_unigram_stats(scored_rows[-2:], rows[-2:], train_texts)
    with pytest.raises(ValueError, match="vocabulary"):
        model.score(
            replace(
                corpus, subwords=SubwordTokenizer({bytes([n]): n for n in range(256)})
            )
        )


@pytest.mark.parametrize(
    "rows",
    [
        [
            *edge_case_documents(),
            *((n, random_text(n, 30) + f" own{n}") for n in range(20)),
        ],
        [(1, "held")],
        [],
    ],
    ids=["odd", "nothing to learn from", "empty"],
)
def test_scores_edge_case_rows(spark, tmp_path, rows):
    def is_held_out(doc_id):
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2

    write_corpus_table(spark, tmp_path, build_document_table(rows))
    actual = language_model_scores(spark, tmp_path).collect()
    assert_unigram_stats(
        actual, rows, [text for doc_id, text in rows if not is_held_out(doc_id)]
    )
    assert all(row.held_out is is_held_out(row.doc_id) for row in actual)
    assert any(row.held_out for row in actual) == bool(rows)
    assert all(-math.inf < row.score < 0 for row in actual)
    assert len({round(row.score, 4) for row in actual if row.n_tokens == 1}) <= 1
