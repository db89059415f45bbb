"""Word vectors learned by random indexing, and pooling into one feature vector per text.

Each word has an index vector: a fixed sparse vector of random signs. Its context vector is the sum
of its neighbours' index vectors over the whole corpus, so words used in similar contexts get
similar vectors. Training takes a single pass: partial sums are computed per partition and merged.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from string import punctuation
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from haulview.llm.documents import text_or_empty
from haulview.llm.tasks import sum_over_partitions
from haulview.llm.words import Words, build_byte_classes

# Words are hashed to this many rows, so the table size is independent of the corpus.
HASH_BUCKETS = 2**14
DIMENSIONS = 64

# Dot products are taken between vectors this many words apart, in chunks to bound memory use.
_CONTEXT_DISTANCES = (1, 2)
_WORDS_PER_STEP = 2**14

# Pooled row layout: two mean vectors, their log norms and log word counts, then the dot products.
VECTOR_COLUMNS = 2 * DIMENSIONS
POOLED_SIZE = VECTOR_COLUMNS + 4 + len(_CONTEXT_DISTANCES)

# The non-zero entries of an index vector.
_SIGNS = (1, -1, 1, -1)

# Case is preserved. Runs of punctuation and of newlines count as words because they signal quality.
_BYTE_CLASSES = build_byte_classes(b" \t\v\f\r", punctuation.encode(), b"\n")


@dataclass(frozen=True)
class WordVectors:
    """An embedding table with one vector per word hash bucket."""

    table: np.ndarray

    @classmethod
    def learn(cls, docs: DataFrame) -> Self:
        """Learn vectors from the whole corpus, independent of row order and partitioning.

        A word's vector is the normalized sum of its unit-length context and index vectors.
        """
        sums = sum_over_partitions(
            docs.select(text_or_empty()), _context_sums, HASH_BUCKETS * DIMENSIONS
        )
        index_vectors = np.zeros((HASH_BUCKETS, DIMENSIONS))
        np.put_along_axis(index_vectors, _index_dimensions().T, _SIGNS, axis=1)
        vectors = _normalize_rows(sums.reshape(index_vectors.shape)) + _normalize_rows(
            index_vectors
        )
        return cls(_normalize_rows(vectors).astype(np.float32))

    def pooled(self, texts: pa.Array) -> np.ndarray:
        """Return one row of ``POOLED_SIZE`` features per text, or zeros if it has no words."""
        words, rows = _hash_words_to_rows(texts)
        pooled = np.zeros((len(texts), POOLED_SIZE), np.float32)
        for i in np.flatnonzero(words.counts):
            pooled[i] = self._pool(rows[words.offsets[i] : words.offsets[i + 1]])
        return pooled

    def _pool(self, rows: np.ndarray) -> np.ndarray:
        """Return the mean vectors of all words and of distinct words, with log norms and counts.

        The two means differ when a text is repetitive. Repetition also affects the mean dot
        products of nearby vectors, which come last.
        """
        distinct_rows, counts = np.unique(rows, return_counts=True)
        weights = np.full((2, len(distinct_rows)), 1 / len(distinct_rows), np.float32)
        weights[0] = counts / len(rows)
        means = weights @ self.table.take(distinct_rows, axis=0)
        log_stats = np.log(
            [*np.linalg.norm(means, axis=1) + 1e-6, len(rows), len(distinct_rows)]
        )

        dot_products = np.zeros(len(_CONTEXT_DISTANCES))
        for start in range(0, len(rows), _WORDS_PER_STEP):
            vectors = self.table.take(rows[start : start + _WORDS_PER_STEP], axis=0)
            dot_products += [
                np.vdot(vectors[lag:], vectors[:-lag]) for lag in _CONTEXT_DISTANCES
            ]
        return np.concatenate([*means, log_stats, dot_products / len(rows)])


def _hash_words_to_rows(texts: pa.Array) -> tuple[Words, np.ndarray]:
    words = Words.split(texts, _BYTE_CLASSES)
    return words, (words.hashes() & (HASH_BUCKETS - 1)).view(np.int64)


def _index_dimensions() -> np.ndarray:
    """Return the dimension of each non-zero index vector entry, indexed by sign and table row."""
    sort_keys = np.random.default_rng(0).random((HASH_BUCKETS, DIMENSIONS), np.float32)
    return np.ascontiguousarray(np.argsort(sort_keys)[:, : len(_SIGNS)].T)


def _context_sums(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    sums = np.zeros(HASH_BUCKETS * DIMENSIONS, np.int64)
    index_dims = _index_dimensions()
    # Rotate the following word's index vector to distinguish right context from left context.
    rotated_dims = (index_dims + 1) % DIMENSIONS
    for batch in batches:
        words, rows = _hash_words_to_rows(batch["text"])
        _, bigram_starts = words.windows(2)
        left = rows[bigram_starts]
        right = rows[bigram_starts + 1]
        for word, neighbour, dims in (
            (right, left, index_dims),
            (left, right, rotated_dims),
        ):
            row_starts = word * DIMENSIONS
            for sign, sign_dims in zip(_SIGNS, dims, strict=True):
                np.add.at(sums, row_starts + sign_dims.take(neighbour), sign)
    return sums


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
