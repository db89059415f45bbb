"""Exact word counts for a corpus, and the unigram score derived from them.

The counts table grows with the corpus. A bounded set of the most frequent words is also shipped to
each task, so only rare words are joined to the table and the join avoids hot keys.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulview.llm.arrays import (
    list_array,
    list_sums,
    offsets_from_lengths,
    struct_array,
)
from haulview.llm.documents import row_key, text_or_empty
from haulview.llm.tasks import map_batches, apply_iterator_udf
from haulview.llm.word_cache import MemoizedWordFunction, WordIdCache
from haulview.llm.words import Words, hash_words
from haulview.operators.joins import join_many_to_one
from haulview.sources.scratch import materialize

MAX_COMMON_WORDS = 2**19
MAX_COMMON_WORD_BYTES = 32

_LOOKUP_SCHEMA = "words long, known long, log_counts double, rare_words array<binary>"


class CommonWords:
    """In-memory word counts, looked up by hash and verified by comparing bytes."""

    def __init__(self, counts: pa.Table):
        words = counts["word"].combine_chunks()
        hashes = hash_words(words)
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        # Append a sentinel for hashes past the end. No word is empty, so it never matches.
        self._words = pa.concat_arrays([words.take(order), pa.array([b""])])
        self._counts = np.append(counts["count"].to_numpy()[order], 0)

    def counts(self, words: pa.BinaryArray) -> np.ndarray:
        """Return the count of each word, or 0 if it is not in the lookup table."""
        indices = np.searchsorted(self._hashes, hash_words(words))
        is_match = pc.equal(self._words.take(indices), words).to_numpy(
            zero_copy_only=False
        )
        return self._counts[indices] * is_match


@dataclass(frozen=True)
class WordCounts:
    """Token frequencies. Tokens are lowercased words, plus one end-of-text token per text."""

    table: DataFrame
    """``word, count`` for every word."""
    common: CommonWords
    texts: int
    tokens: int
    distinct_tokens: int

    @classmethod
    def of(cls, docs: DataFrame, max_common: int = MAX_COMMON_WORDS) -> Self:
        """Count the tokens in all texts. ``max_common`` does not affect the scores."""
        partial_counts = map_batches(
            docs.select("text"), _count_words, "word binary, count long"
        )
        table = materialize(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        )

        # Bucket counts on a log scale, so there are at most a few hundred buckets.
        histogram = table.groupBy(F.floor(4 * F.log2("count"))).agg(
            F.min("count").alias("least"),
            F.count("*").alias("words"),
            F.sum("count").alias("uses"),
        )
        vocab_size = n_words = 0
        is_common = F.lit(False)
        for bucket in sorted(histogram.collect(), key=lambda bucket: -bucket.least):
            vocab_size = vocab_size + bucket.words
            n_words = n_words + bucket.uses
            if vocab_size <= max_common:
                is_common = F.col("count") >= bucket.least
        common = table.where(
            is_common & (F.length("word") <= MAX_COMMON_WORD_BYTES)
        ).toArrow()
        n_docs = docs.count()
        return cls(
            table,
            CommonWords(common),
            n_docs,
            n_words + n_docs,
            vocab_size + min(n_docs, 1),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``key, n_tokens, n_known, train_tokens, base_score`` for each row.

        ``base_score`` is the log10 probability of the words and the end-of-text token, with add-one
        smoothing. All out-of-vocabulary words share one extra vocabulary entry.
        """
        lookup = apply_iterator_udf(
            partial(_look_up_common_words, self.common), _LOOKUP_SCHEMA, text_or_empty()
        ).alias("s")
        with_row_ids = docs.select(
            row_key(), F.monotonically_increasing_id().alias("row"), lookup
        )
        doc_stats = materialize(with_row_ids.select("key", "row", "s.*"))
        rare_words = doc_stats.select("row", F.explode("rare_words").alias("word"))
        rare_stats = (
            join_many_to_one(rare_words, self.table, "word", "inner")
            .groupBy("row")
            .agg(
                F.count("*").alias("rare"),
                F.sum(F.log10(F.col("count") + 1)).alias("rare_logs"),
            )
        )
        n_tokens = F.col("words") + 1
        log_counts = (
            F.col("log_counts") + F.col("rare_logs") + math.log10(self.texts + 1)
        )
        log_total = math.log10(self.tokens + self.distinct_tokens + 1)
        return (
            doc_stats.join(rare_stats, "row", "left")
            .fillna(0, ["rare", "rare_logs"])
            .select(
                "key",
                n_tokens.alias("n_tokens"),
                (F.col("known") + F.col("rare") + min(self.texts, 1)).alias("n_known"),
                F.lit(self.tokens).cast("long").alias("train_tokens"),
                (log_counts - n_tokens * log_total).alias("base_score"),
            )
        )


def _look_up_common_words(
    common: CommonWords, batches: Iterator[pa.Array]
) -> Iterator[pa.StructArray]:
    """Yield each text's common-word statistics, along with the words not found in ``common``."""
    get_counts = MemoizedWordFunction(lambda words: pa.array(common.counts(words)))
    for texts in batches:
        words = Words.split(texts, lower=True)
        tokens = words.spellings()
        counts = get_counts(tokens).to_numpy()
        n_known = list_sums(counts > 0, words.offsets)
        yield struct_array(
            words=words.counts,
            known=n_known,
            log_counts=list_sums(np.log10(counts + 1), words.offsets),
            rare_words=list_array(
                offsets_from_lengths(words.counts - n_known), tokens.filter(counts == 0)
            ),
        )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial word counts for a partition, flushing whenever the word cache is full."""
    while True:
        cache = WordIdCache()
        words = []
        counts = np.zeros(0, np.int64)
        for batch in batches:
            word_ids, new_words = cache.assign(
                Words.split(batch["text"], lower=True).spellings()
            )
            words.append(new_words)
            counts = np.pad(counts, (0, len(new_words)))
            np.add.at(counts, word_ids, 1)
            if cache.is_full():
                break
        if not words:
            return
        yield pa.record_batch({"word": pa.concat_arrays(words), "count": counts})
