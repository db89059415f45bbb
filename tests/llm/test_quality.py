"""Tests for the quality classifier, including evaluation on held-out documents."""

import numpy as np
import pyarrow as pa
import pytest

from haulview.llm.documents import read_table
from haulview.llm.quality import fit_network, fit_temperature, train_quality_classifier
from haulview.llm.queries import quality_scores
from haulview.llm.random_indexing import DIMENSIONS, POOLED_SIZE, WordVectors
from tests.llm.corpora import (
    assert_other_columns_preserved,
    sorted_tuples,
    edge_case_documents,
    random_text,
)


def test_word_vectors_reflect_shared_context_and_are_partition_invariant(documents):
    texts = ["the cat sleeps", "the dog sleeps", "we run fast"] * 5
    docs = documents(enumerate(texts))
    vectors = WordVectors.learn(docs)
    cat, dog, run = vectors.pooled(pa.array(["cat", "dog", "run"]))[:, :DIMENSIONS]
    assert cat @ dog - cat @ run > cat @ cat / 4
    assert np.array_equal(vectors.table, WordVectors.learn(docs.coalesce(1)).table)


def test_network_learns_nonlinear_decision_boundary():
    features = np.zeros((4000, POOLED_SIZE))
    features[:, :2] = np.random.default_rng(0).normal(size=(4000, 2))
    labels = (features[:, 0] * features[:, 1] > 0).astype(float)
    network = fit_network(features[:3000], labels[:3000])
    assert np.mean((network.logits(features[3000:]) > 0) == labels[3000:]) > 0.9


def test_temperature_scaling_calibrates_overconfident_logits():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.logistic(size=20_000) < logits).astype(float)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.08)


def test_classifier_is_accurate_on_held_out_documents(spark, given_folder):
    labels = read_table(spark, given_folder, "labels")
    scored = (
        quality_scores(spark, given_folder)
        .join(labels, "doc_id")
        .where("held_out")
        .toPandas()
    )
    assert (scored.predicted == (scored.score >= 0.3)).all()
    assert (scored.predicted == scored.quality).mean() > max(
        0.93, scored.quality.mean()
    )


def test_classifier_handles_edge_case_documents_and_labels(spark, documents):
    high_quality = [(n, random_text(n, 80)) for n in range(100)]
    low_quality = [
        (n, random_text(n, 80).replace(" ", " $$$ ")) for n in range(100, 200)
    ]
    rows = high_quality + low_quality + edge_case_documents()
    labels = [(n, int(n < 100)) for n in range(0, 200, 2)] * 2
    labels += [(1, None), (3, 0), (3, 1), (None, 0), (5000, 0), (901, 1), (908, 1)]
    docs = documents(rows)
    classifier = train_quality_classifier(
        docs, spark.createDataFrame(labels, "doc_id long, quality int"), max_examples=60
    )

    scored = classifier.score(docs).collect()
    assert sorted_tuples((row.doc_id, row.text) for row in scored) == sorted_tuples(
        rows
    )
    assert all(0 <= row.score <= 1 for row in scored)
    assert all(
        (row.score > 0.5) == (row.doc_id < 100)
        for row in scored
        if row.doc_id in range(200)
    )
    assert len({round(row.score, 9) for row in scored if not row.text}) == 1
    assert_other_columns_preserved(scored, "score")
    filtered_df = classifier.keep_good(docs, 0.5)
    assert (filtered_df.columns, filtered_df.count()) == (
        docs.columns,
        sum(row.score >= 0.5 for row in scored),
    )


def test_empty_training_data_gives_neutral_score(spark, documents):
    empty_labels = spark.createDataFrame([], "doc_id long, quality int")
    classifier = train_quality_classifier(documents([]), empty_labels)
    assert classifier.score(documents([])).count() == 0
    assert classifier.score(documents([(1, "anything")])).first().score == 0.5
