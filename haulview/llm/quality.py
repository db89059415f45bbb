"""Quality classifier: pooled random-indexing vectors, a two-layer MLP and temperature scaling.

Word vectors are learned unsupervised from all texts. The network is trained on the driver with a
bounded sample of labelled texts, then scores every text on the executors. A document's score
depends only on its text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulview.llm.arrays import list_array, struct_array
from haulview.llm.documents import row_key, text_or_empty, with_struct_fields
from haulview.llm.learning import Adam, unflatten_weights, weight_count
from haulview.llm.random_indexing import POOLED_SIZE, VECTOR_COLUMNS, WordVectors
from haulview.llm.tasks import apply_batch_udf
from haulview.sources.scratch import Workspace

MAX_EXAMPLES = 20_000

HIDDEN_UNITS = 32
STEPS = 1500
EXAMPLES_PER_STEP = 256
LEARNING_RATE = 0.003

# L2 regularization strength relative to the summed loss, so its effect shrinks as the number of
# examples grows.
WEIGHT_PENALTY = 10.0

# One in this many examples, stratified by label, is held out to calibrate the temperature.
CALIBRATION_STRIDE = 5

_WEIGHT_LAYOUT = {
    "hidden": (POOLED_SIZE, HIDDEN_UNITS),
    "hidden_bias": (HIDDEN_UNITS,),
    "output": (HIDDEN_UNITS,),
    "output_bias": (1,),
}


@dataclass(frozen=True)
class Network:
    """An MLP with standardized inputs, one ReLU hidden layer and a single output."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log odds of label 1."""
        return self._forward(features)[-1]

    def gradient(
        self, features: np.ndarray, labels: np.ndarray, penalty: float
    ) -> np.ndarray:
        """Return the gradient of mean cross-entropy plus ``penalty / 2`` times squared weights."""
        inputs, hidden, logits = self._forward(features)
        flat_grads = np.empty_like(self.weights)
        params = unflatten_weights(self.weights, _WEIGHT_LAYOUT)
        grads = unflatten_weights(flat_grads, _WEIGHT_LAYOUT)
        grad_logits = (_sigmoid(logits) - labels) / len(labels)
        grad_hidden = np.outer(grad_logits, params.output) * (hidden > 0)
        grads.hidden[:] = inputs.T @ grad_hidden + penalty * params.hidden
        grads.hidden_bias[:] = grad_hidden.sum(0)
        grads.output[:] = grad_logits @ hidden + penalty * params.output
        grads.output_bias[:] = grad_logits.sum()
        return flat_grads

    def _forward(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        params = unflatten_weights(self.weights, _WEIGHT_LAYOUT)
        inputs = (features - self.centre) / self.spread
        hidden = np.maximum(inputs @ params.hidden + params.hidden_bias, 0)
        return inputs, hidden, hidden @ params.output + params.output_bias


@dataclass(frozen=True)
class QualityClassifier:
    """A trained classifier. It takes a few megabytes regardless of the training data size."""

    vectors: WordVectors
    network: Network
    temperature: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1. Empty and null texts get the same score."""
        scores = apply_batch_udf(self._scores, "score double", text_or_empty())
        return with_struct_fields(docs, scores)

    def keep_good(self, docs: DataFrame, min_score: float) -> DataFrame:
        """Return the rows that score at least ``min_score``, unchanged."""
        return docs.where(
            apply_batch_udf(self._scores, "score double", text_or_empty()).score
            >= min_score
        )

    def _scores(self, texts: pa.Array) -> pa.StructArray:
        logits = self.network.logits(self.vectors.pooled(texts))
        return struct_array(score=_sigmoid(logits / self.temperature))


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = MAX_EXAMPLES,
) -> QualityClassifier:
    """Train a classifier on the 0/1 column ``label_col`` of ``labels``, joined on ``doc_id``.

    Uses at most ``max_examples`` labelled documents, sampled by a hash of their ids. Null,
    conflicting and unmatched labels are ignored, and duplicate rows count once. With no labels,
    every score is 0.5.
    """
    vectors = WordVectors.learn(docs)
    features, targets = _sample_examples(docs, labels, label_col, vectors, max_examples)
    is_calibration = np.zeros(len(targets), bool)
    is_calibration[
        np.argsort(targets, kind="stable")[CALIBRATION_STRIDE - 1 :: CALIBRATION_STRIDE]
    ] = 1
    network = fit_network(features[~is_calibration], targets[~is_calibration])
    temperature = fit_temperature(
        network.logits(features[is_calibration]), targets[is_calibration]
    )
    return QualityClassifier(vectors, network, temperature)


def fit_network(features: np.ndarray, labels: np.ndarray) -> Network:
    """Train the network for a fixed number of steps on random mini-batches."""
    if not len(labels):
        return Network(
            np.zeros(POOLED_SIZE),
            np.ones(POOLED_SIZE),
            np.zeros(weight_count(_WEIGHT_LAYOUT)),
        )
    rng = np.random.default_rng(0)
    weights = rng.normal(0, 0.1, weight_count(_WEIGHT_LAYOUT))
    # Vector dimensions share one scale; scaling each separately would amplify noise to signal level.
    variances = features.var(0)
    variances[:VECTOR_COLUMNS] = variances[:VECTOR_COLUMNS].mean()
    network = Network(features.mean(0), np.sqrt(variances) + 1e-3, weights)
    optimizer = Adam(weights, LEARNING_RATE)
    penalty = WEIGHT_PENALTY / len(labels)
    for _ in range(STEPS):
        batch_indices = rng.integers(len(labels), size=EXAMPLES_PER_STEP)
        optimizer.step(
            network.gradient(features[batch_indices], labels[batch_indices], penalty)
        )
    return network


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the maximum-likelihood temperature for the logits, or 1 if there are no labels.

    Labels are smoothed as in Platt scaling, so that a small sample that happens to be classified
    perfectly cannot make the classifier overconfident.
    """
    if not len(labels):
        return 1.0
    positives = labels.sum()
    negatives = (1 - labels).sum()
    targets = np.where(
        labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )

    def loss(temperature: float) -> float:
        return np.sum(
            np.logaddexp(0, logits / temperature) - targets * logits / temperature
        )

    return float(min(np.geomspace(1 / 8, 8, 121), key=loss))


def _sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    vectors: WordVectors,
    max_examples: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sample's pooled vectors and labels, in an order determined only by row content."""

    def pool_texts(texts: pa.Array) -> pa.ListArray:
        return list_array(
            POOLED_SIZE * np.arange(len(texts) + 1), vectors.pooled(texts).ravel()
        )

    raw_labels = labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
    consistent_labels = (
        raw_labels.groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .where("label IN (0, 1)")
    )
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(2**52)) / 2**52
    with Workspace(docs.sparkSession) as workspace:
        valid_labels = workspace.materialize(
            consistent_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        )
        # Pre-filter to about twice the sample size to keep the sort small for any number of labels.
        sampled_labels = (
            valid_labels.where(sample_key * valid_labels.count() <= 2 * max_examples)
            .orderBy(sample_key, "doc_id")
            .limit(max_examples)
        )
        labelled_docs = docs.select("doc_id", text_or_empty()).join(
            F.broadcast(sampled_labels), "doc_id"
        )
        pooled = apply_batch_udf(pool_texts, "array<float>", "text").alias("features")
        examples = workspace.materialize(
            labelled_docs.select(row_key(), "label", pooled)
        )
        sort_keys = (F.xxhash64("key"), "key")
        sample = (
            examples.dropDuplicates(["key"])
            .orderBy(*sort_keys)
            .limit(max_examples)
            .toArrow()
        )
    features = sample["features"].combine_chunks().flatten().to_numpy()
    return (
        features.reshape(-1, POOLED_SIZE).astype(np.float64),
        sample["label"].to_numpy(),
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
