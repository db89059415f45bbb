"""Vocabulary clustering into token classes, to reduce the size of a model's softmax.

A token's probability is its class probability times its relative frequency in the class (Goodman,
2001). That frequency ignores context, so the approximation is only accurate if tokens in a class
have similar predecessors. Classes are therefore learned by clustering the corpus's bigram counts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa

from haulview.llm.attention import ModelShape
from haulview.llm.subwords import EncodedCorpus, SubwordTokenizer, unpack_ids
from haulview.llm.tasks import sum_over_partitions

# Number of predecessor buckets: one for each of the most frequent tokens, and one for the rest.
PREDECESSORS = 256
CLUSTERING_STEPS = 10

# Additive smoothing, so bigrams unseen in a class have nonzero probability.
_PAIR_PSEUDOCOUNT = 1e-3


@dataclass(frozen=True)
class TokenTable:
    """Lookup table from token id to embedding row, class and within-class log probability.

    ``class_shares`` holds each class's fraction of all token occurrences.
    """

    rows: np.ndarray
    classes: np.ndarray
    log_shares: np.ndarray
    class_shares: np.ndarray

    @classmethod
    def learn(cls, corpus: EncodedCorpus, shape: ModelShape) -> Self:
        """Fit the table from the corpus's add-one smoothed unigram counts and its bigram counts."""
        tokenizer = corpus.subwords
        ids = corpus.ids.select("ids")
        size = tokenizer.end + 1
        counts = 1 + sum_over_partitions(
            ids, partial(_count_ids, tokenizer.id_type, size), size
        )
        rows = embedding_rows(tokenizer, counts, shape.inputs)
        size = shape.inputs * PREDECESSORS
        bigram_counts = sum_over_partitions(
            ids, partial(_count_pairs, tokenizer.id_type, rows, size), size
        )
        return cls.from_counts(
            counts, rows, bigram_counts.reshape(-1, PREDECESSORS), shape.classes
        )

    @classmethod
    def from_counts(
        cls,
        counts: np.ndarray,
        rows: np.ndarray,
        bigram_counts: np.ndarray,
        num_classes: int,
    ) -> Self:
        """Build the table from predecessor counts per embedding row. Class 0 is end-of-text only."""
        classes = np.append(0, 1 + cluster(bigram_counts[1:], num_classes - 1))[rows]
        totals = np.bincount(classes, counts, num_classes)
        return cls(
            rows, classes, np.log(counts / totals[classes]), totals / totals.sum()
        )

    def examples(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the previous token's embedding row and the target class for each token.

        ``ids`` must hold complete texts, since each end-of-text token also starts the next text.
        """
        return np.roll(self.rows.take(ids), 1), self.classes.take(ids)


def embedding_rows(
    tokenizer: SubwordTokenizer, counts: np.ndarray, size: int
) -> np.ndarray:
    """Map token ids to embedding rows: end-of-text first, then by descending frequency.

    Rare tokens share the last two rows, depending on whether they start a word.
    """
    ids_by_frequency = np.argsort(-counts[: tokenizer.end], kind="stable")
    dedicated_ids = np.append(tokenizer.end, ids_by_frequency[: size - 3])
    rows = size - 1 - tokenizer.opens_word.astype(np.int64)
    rows[dedicated_ids] = np.arange(len(dedicated_ids))
    return rows


def cluster(counts: np.ndarray, num_clusters: int) -> np.ndarray:
    """Assign each row of counts to the cluster that maximizes its likelihood.

    Uses k-means with Kullback-Leibler divergence. Clusters are added one at a time, each
    initialized from the row with the highest loss under the existing clusters.
    """
    best_log_likelihoods = (counts * _log_distributions(counts)).sum(axis=1)
    labels = np.zeros(len(counts), np.int64)
    totals = counts.sum(axis=0, keepdims=True)
    while len(totals) < num_clusters:
        losses = best_log_likelihoods - (counts @ _log_distributions(totals).T).max(
            axis=1
        )
        totals = np.vstack([totals, counts[losses.argmax()]])
        for _ in range(CLUSTERING_STEPS):
            labels = (counts @ _log_distributions(totals).T).argmax(axis=1)
            totals = np.eye(len(totals))[labels].T @ counts
    return labels


def _log_distributions(counts: np.ndarray) -> np.ndarray:
    smoothed = counts + _PAIR_PSEUDOCOUNT
    return np.log(smoothed / smoothed.sum(axis=1, keepdims=True))


def _count_ids(
    id_type: np.dtype, size: int, batches: Iterator[pa.RecordBatch]
) -> np.ndarray:
    counts = np.zeros(size, np.int64)
    for batch in batches:
        counts += np.bincount(unpack_ids(batch["ids"], id_type)[1], minlength=size)
    return counts


def _count_pairs(
    id_type: np.dtype, rows: np.ndarray, size: int, batches: Iterator[pa.RecordBatch]
) -> np.ndarray:
    counts = np.zeros(size, np.int64)
    rows = rows.astype(np.int32)
    for batch in batches:
        current_rows = rows.take(unpack_ids(batch["ids"], id_type)[1])
        previous_rows = np.minimum(np.roll(current_rows, 1), PREDECESSORS - 1)
        counts += np.bincount(
            current_rows * PREDECESSORS + previous_rows, minlength=size
        )
    return counts
