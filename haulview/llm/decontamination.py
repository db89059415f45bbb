"""Detect benchmark contamination in documents using Wu-Manber search within each partition.

The search tables are shipped with the tasks, so documents are never shuffled. To bound table size,
a large benchmark is split into chunks that are matched against the documents one at a time.
"""

import math
from collections.abc import Iterator
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulview.llm.arrays import (
    list_array,
    offsets_from_parent_indices,
    concat_ranges,
    struct_array,
)
from haulview.llm.documents import unique_column_name, text_or_empty, with_struct_fields
from haulview.llm.spans import SPANS_TYPE, Spans
from haulview.llm.tasks import apply_batch_udf
from haulview.llm.words import Words, build_byte_classes
from haulview.llm.wu_manber import WuManber
from haulview.sources.scratch import materialize

WINDOW_WORDS = 10

# Target amount of benchmark text per set of search tables.
BENCHMARK_CHUNK_BYTES = 4 * 2**20

# Every non-alphanumeric ASCII character is a word delimiter.
_BYTE_CLASSES = build_byte_classes(
    bytes(set(range(128)) - set((ascii_letters + digits).encode()))
)

_FINDINGS_SCHEMA = f"n_words long, n_hit long, hits {SPANS_TYPE}, items array<string>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    chunk_bytes: int = BENCHMARK_CHUNK_BYTES,
) -> DataFrame:
    """Annotate documents with their n-gram matches against ``benchmark`` (``item_id, text``).

    An n-gram is any ``window_words`` consecutive words of an item; shorter items are matched in
    full. Matching ignores ASCII punctuation and ASCII case. Adds these columns:

    - ``n_words`` and ``n_hit``: the total word count and the number of words covered by a match.
    - ``hits``: the matched words, as maximal spans of word positions.
    - ``items``: the distinct ids of the matched items, as sorted strings.

    Items whose text is null or has no words never match. An item with a null id counts towards
    the hits but is omitted from ``items``.
    """
    annotated_df, findings_col = _with_findings(
        docs, benchmark, window_words, chunk_bytes
    )
    return with_struct_fields(annotated_df, F.col(findings_col)).drop(findings_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop rows in which ``find_contamination`` finds a match, leaving the rest unchanged."""
    annotated_df, findings_col = _with_findings(
        docs, benchmark, window_words, BENCHMARK_CHUNK_BYTES
    )
    return annotated_df.where(F.col(findings_col)["n_hit"] == 0).drop(findings_col)


def _with_findings(
    docs: DataFrame, benchmark: DataFrame, window_words: int, chunk_bytes: int
) -> tuple[DataFrame, str]:
    if window_words <= 0:
        raise ValueError(f"a window must have at least one word, got {window_words}")
    findings_col = unique_column_name(docs, "_findings")
    chunk_col = unique_column_name(docs, "_latest")
    empty_findings = (
        f"named_struct('hits', CAST(NULL AS {SPANS_TYPE}), 'items', array())"
    )
    docs = docs.withColumn(findings_col, F.expr(empty_findings))
    for i, chunk in enumerate(_portions(benchmark, chunk_bytes)):
        if i:
            # Materialize the findings so far to release the previous chunk's search tables.
            docs = materialize(docs)
        inputs = F.struct(text_or_empty(), F.col(findings_col)["hits"].alias("hits"))
        matcher = _BenchmarkMatcher(chunk, window_words)
        items = F.array_sort(
            F.array_union(F.col(findings_col)["items"], F.col(chunk_col)["items"])
        )
        docs = (
            docs.withColumn(
                chunk_col, apply_batch_udf(matcher.findings, _FINDINGS_SCHEMA, inputs)
            )
            .withColumn(findings_col, F.col(chunk_col).withField("items", items))
            .drop(chunk_col)
        )
    return docs, findings_col


def _portions(benchmark: DataFrame, chunk_bytes: int) -> Iterator[pa.Table]:
    """Deduplicate and hash-partition items into one or more chunks of about ``chunk_bytes``."""
    items = benchmark.select(
        F.col("item_id").cast("string"), text_or_empty()
    ).distinct()
    (total_bytes,) = items.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()
    num_chunks = math.ceil((total_bytes or 1) / chunk_bytes)
    for i in range(num_chunks):
        yield items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_chunks)) == i
        ).toArrow()


class _BenchmarkMatcher:
    """Matches n-grams using separate tables per length, so short items do not limit all shifts."""

    def __init__(self, items: pa.Table, window_words: int):
        self._item_ids = items["item_id"].combine_chunks()
        self._words = words = Words.split(
            items["text"].combine_chunks(), _BYTE_CLASSES, lower=True
        )
        lengths = np.minimum(words.counts, window_words)
        self._tables = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            ngram_counts = (words.counts - length + 1) * (lengths == length)
            self._tables.append(
                WuManber(words, concat_ranges(words.offsets[:-1], ngram_counts), length)
            )

    def findings(self, batch: pa.StructArray) -> pa.StructArray:
        """Find matches in each ``text`` and merge them with its ``hits`` from earlier chunks."""
        words = Words.split(batch.field("text"), _BYTE_CLASSES, lower=True)
        spans, pairs = [], [np.empty(0, np.int64)]
        for table in self._tables:
            starts, patterns = table.search(words)
            doc_idx = words.text_of(starts)
            starts = starts - words.offsets[doc_idx]
            spans.append(Spans(len(batch), doc_idx, starts, starts + table.length))
            matches = np.unique(doc_idx << 32 | patterns)
            counts, origins = table.origins(matches % 2**32)
            pairs.append(
                np.repeat(matches >> 32, counts) << 32 | self._words.text_of(origins)
            )

        hits = Spans.from_arrow(batch.field("hits")).merged(*spans)
        doc_idx, item_idx = np.divmod(np.unique(np.concatenate(pairs)), 2**32)
        ids = self._item_ids.take(item_idx)
        has_id = pc.is_valid(ids).to_numpy(zero_copy_only=False)
        return struct_array(
            n_words=words.counts,
            n_hit=hits.covered(),
            hits=hits.to_arrow(),
            items=list_array(
                offsets_from_parent_indices(doc_idx[has_id], len(batch)),
                ids.drop_null(),
            ),
        )
