"""Exact substring deduplication across a corpus, using seed-and-extend matching.

1. Select seeds from each distinct text by winnowing, and count them.
2. Join texts to the seeds that occur at least twice, and emit a short excerpt per seed.
3. Extend each seed's excerpts word by word in both directions, keeping sufficiently long matches.
4. Merge each text's matches into maximal repeated spans and remove them.

Occurrences are never compared pairwise. Identical excerpts within a batch are known matches, so
only one copy is shuffled. Hot seeds, which are too frequent for a single task, are instead expanded
to each full window around them before the shuffle, and those windows are counted.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from haulview.llm.arrays import (
    combine_hashes,
    flatten_lists,
    list_array,
    offsets_from_parent_indices,
    offsets_from_lengths,
    parent_indices_from_offsets,
    concat_ranges,
    find_run_offsets,
    struct_array,
)
from haulview.llm.documents import (
    row_key,
    text_or_empty,
    with_struct_fields,
    join_on_row_key,
)
from haulview.llm.seeds import Anchors, MatchLengths, extend
from haulview.llm.spans import SPANS_TYPE, Spans
from haulview.llm.tasks import map_batches, apply_batch_udf
from haulview.llm.words import Words, window_hashes
from haulview.operators.joins import join_many_to_one
from haulview.sources.scratch import Store, Workspace, materialize

MIN_REPEAT_WORDS = 50

# Maximum occurrences of a seed sent to one task. More frequent seeds are treated as hot keys.
MAX_SEED_GROUP = 2000

# Each row is either a confirmed match (``stop`` is set) or an excerpt, as text or window hashes.
_EXCERPT_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["text_number", "start", "stop", "seed", "before"], pa.int64()),
        "excerpt": pa.binary(),
        "windows": pa.list_(pa.int64()),
    }
)
_REMOVAL_SCHEMA = f"text string, n_words long, n_removed long, repeats {SPANS_TYPE}"


def remove_repeats(
    docs: DataFrame,
    min_words: int = MIN_REPEAT_WORDS,
    seed_words: int | None = None,
    max_seed_group: int = MAX_SEED_GROUP,
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that occurs at multiple positions in the corpus.

    All occurrences are removed, including repeats within a single text. Words are compared exactly,
    ignoring the whitespace between them. ``text`` is replaced by the remaining text with whitespace
    preserved. Adds ``n_words``, ``n_removed`` and ``repeats`` (the maximal repeated word spans).

    Duplicate rows count as separate occurrences. Texts without repeats, including nulls, are left
    unchanged. ``seed_words`` and ``max_seed_group`` do not affect the result.
    """
    lengths = MatchLengths(min_words, seed_words or max(min_words // 3, 1))
    joined, spans_col = join_on_row_key(
        docs, _find_repeated_spans(docs, lengths, max_seed_group)
    )
    udf_input = F.struct(
        F.col("text").cast("string").alias("text"), F.col(spans_col).alias("spans")
    )
    return with_struct_fields(
        joined, apply_batch_udf(_remove_spans, _REMOVAL_SCHEMA, udf_input)
    ).drop(spans_col)


def _find_repeated_spans(
    docs: DataFrame, lengths: MatchLengths, max_seed_group: int
) -> DataFrame:
    """Return ``key, spans`` for documents that contain repeats. The spans may overlap."""
    seed_counts = apply_batch_udf(
        partial(_count_seeds, lengths),
        "n_words long, seeds array<struct<seed: long, uses: long>>",
        text_or_empty(),
    )
    text_id = F.unhex(F.sha2(text_or_empty(), 256)).alias("text_id")
    with Workspace(docs.sparkSession) as workspace:
        store = workspace.materialize
        doc_seeds = docs.select(row_key(), text_id, seed_counts.alias("w"))
        doc_seeds = store(doc_seeds.select("key", "key.doc_id", "text_id", "w.*"))
        deduplicated = doc_seeds.groupBy("text_id", "n_words").agg(
            F.count("*").alias("copies"),
            *(F.any_value(c).alias(c) for c in ("key", "seeds")),
        )
        texts = store(
            deduplicated.withColumn("text_number", F.monotonically_increasing_id())
        )

        shared_seeds = store(_shared_seeds(texts, max_seed_group))
        keyed_texts = docs.select(row_key(), text_or_empty()).dropDuplicates(["key"])
        candidates = keyed_texts.join(shared_seeds, "key").drop("key")
        schema = from_arrow_schema(_EXCERPT_SCHEMA)
        excerpts = store(
            map_batches(candidates, partial(_extract_excerpts, lengths), schema)
        )

        duplicate_texts = texts.where(
            (F.col("copies") > 1) & (F.col("n_words") >= lengths.window)
        )
        spans = (
            _extend_by_seed_group(excerpts, lengths)
            .union(_match_by_window_hash(excerpts, lengths, store))
            .union(
                excerpts.where("stop IS NOT NULL").select(
                    "text_number", "start", "stop"
                )
            )
            .union(duplicate_texts.select("text_number", F.lit(0), "n_words"))
            .groupBy("text_number")
            .agg(_collect_structs("spans", "start", "stop"))
        )
        text_spans = spans.join(texts, "text_number").select("text_id", "spans")
        doc_keys = doc_seeds.select("key", "doc_id", "text_id")
        doc_spans = join_many_to_one(
            doc_keys, text_spans, "text_id", "inner", row_id="doc_id"
        )
        return materialize(doc_spans.select("key", "spans").dropDuplicates(["key"]))


def _shared_seeds(texts: DataFrame, max_seed_group: int) -> DataFrame:
    """Return ``key, text_number, seeds`` with each text's repeated seeds, flagging the hot ones."""
    seed_counts = texts.select("text_number", F.inline("seeds"))
    totals = (
        seed_counts.groupBy("seed").agg(F.sum("uses").alias("total")).where("total > 1")
    )
    shared_seeds = totals.select(
        "seed", (F.col("total") > max_seed_group).alias("crowded")
    )
    return (
        join_many_to_one(seed_counts, shared_seeds, "seed", "inner")
        .groupBy("text_number")
        .agg(_collect_structs("seeds", "seed", "crowded"))
        .join(texts.select("text_number", "key"), "text_number")
    )


def _extend_by_seed_group(excerpts: DataFrame, lengths: MatchLengths) -> DataFrame:
    seed_groups = (
        excerpts.where("excerpt IS NOT NULL")
        .groupBy("seed")
        .agg(
            _collect_structs("occurrences", "text_number", "start", "before", "excerpt")
        )
    )
    return map_batches(
        seed_groups,
        partial(_extend_matches, lengths),
        "text_number long, start long, stop long",
    )


def _match_by_window_hash(
    excerpts: DataFrame, lengths: MatchLengths, store: Store
) -> DataFrame:
    """Match hot-seed excerpts by hash. Duplicates match in full; others are checked per window."""
    hot_excerpts = excerpts.where("size(windows) > 0").select(
        "text_number", "start", "windows"
    )
    location = F.any_value(F.struct("text_number", "start")).alias("place")
    excerpt_counts = store(
        hot_excerpts.groupBy("windows").agg(F.count("*").alias("uses"), location)
    )
    duplicates = excerpt_counts.where("uses > 1").select("windows")
    full_matches = join_many_to_one(
        hot_excerpts, duplicates, "windows", "left_semi", row_id="text_number"
    )

    windows = excerpt_counts.selectExpr(
        "place.*", "uses", "posexplode(windows) AS (shift, window)"
    )
    repeated = windows.groupBy("window").count().where("count > 1").select("window")
    window_matches = join_many_to_one(
        windows.where("uses = 1"), repeated, "window", "left_semi"
    )
    start = F.col("start") + F.col("shift")
    return window_matches.select("text_number", start, start + lengths.window).union(
        full_matches.selectExpr(
            "text_number", "start", f"start + size(windows) + {lengths.window - 1}"
        )
    )


def _collect_structs(name: str, *columns: str) -> Column:
    return F.collect_list(F.struct(*columns)).alias(name)


def _count_seeds(lengths: MatchLengths, texts: pa.Array) -> pa.StructArray:
    """Return each text's word count and its distinct seeds with their occurrence counts."""
    words = Words.split(texts)
    anchors = Anchors.winnow(words, words.hashes(), lengths)
    text_indices = parent_indices_from_offsets(anchors.offsets)
    seeds = anchors.seed[np.lexsort((anchors.seed, text_indices))]
    run_offsets = find_run_offsets(text_indices, seeds)
    seed_counts = struct_array(seed=seeds[run_offsets[:-1]], uses=np.diff(run_offsets))
    offsets = offsets_from_parent_indices(text_indices[run_offsets[:-1]], len(texts))
    return struct_array(n_words=words.counts, seeds=list_array(offsets, seed_counts))


def _extract_excerpts(
    lengths: MatchLengths, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the windows that selected each shared-seed anchor, as text or (if hot) as hashes."""
    for batch in batches:
        words = Words.split(batch["text"])
        hashes = words.hashes()
        anchors = Anchors.winnow(words, hashes, lengths)
        offsets, shared_seeds = flatten_lists(batch["seeds"])
        shared_keys = combine_hashes(
            parent_indices_from_offsets(offsets), shared_seeds.field("seed").to_numpy()
        )
        hot_keys = shared_keys[
            shared_seeds.field("crowded").to_numpy(zero_copy_only=False)
        ]
        text_indices = parent_indices_from_offsets(anchors.offsets)
        anchor_keys = combine_hashes(text_indices, anchors.seed)
        shared_indices = np.flatnonzero(np.isin(anchor_keys, shared_keys))

        text_indices = text_indices[shared_indices]
        first = anchors.first[shared_indices]
        last = anchors.last[shared_indices]
        bounds = zip(
            words.starts[first], words.stops[last + lengths.window - 1], strict=True
        )
        excerpts = pa.array(
            [words.content[start:stop] for start, stop in bounds], pa.binary()
        )
        codes = excerpts.dictionary_encode().indices.to_numpy()
        _, unique_indices, excerpt_counts = np.unique(
            codes, return_index=True, return_counts=True
        )

        starts = first - words.offsets[text_indices]
        is_duplicate = excerpt_counts[codes] > 1
        stops = starts + last - first + lengths.window
        matches = Spans(
            len(batch),
            text_indices[is_duplicate],
            starts[is_duplicate],
            stops[is_duplicate],
        ).merged()
        text_numbers = batch["text_number"].take(matches.owners)
        yield _build_excerpt_batch(
            text_number=text_numbers, start=matches.starts, stop=matches.stops
        )

        is_hot = np.isin(anchor_keys[shared_indices[unique_indices]], hot_keys)
        window_counts = (last - first + 1)[unique_indices] * is_hot
        windows = window_hashes(hashes, lengths.window)[
            concat_ranges(first[unique_indices], window_counts)
        ]
        yield _build_excerpt_batch(
            text_number=batch["text_number"].take(text_indices[unique_indices]),
            start=starts[unique_indices],
            seed=anchors.seed[shared_indices[unique_indices]],
            before=anchors.position[shared_indices[unique_indices]]
            - first[unique_indices],
            excerpt=excerpts.take(pa.array(unique_indices, mask=is_hot)),
            windows=list_array(
                offsets_from_lengths(window_counts), windows.view(np.int64)
            ),
        )


def _build_excerpt_batch(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    """Build an ``_EXCERPT_SCHEMA`` batch, filling missing columns with nulls."""
    nulls = {
        field.name: pa.nulls(len(columns["start"]), field.type)
        for field in _EXCERPT_SCHEMA
    }
    return pa.record_batch(nulls | columns, _EXCERPT_SCHEMA)


def _extend_matches(
    lengths: MatchLengths, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        group_offsets, occurrences = flatten_lists(batch["occurrences"])
        text_number, excerpt_start, seed_offsets, excerpts = occurrences.flatten()
        matched, start, stop = extend(
            Words.split(excerpts),
            seed_offsets.to_numpy(),
            parent_indices_from_offsets(group_offsets),
            lengths,
        )
        excerpt_start = excerpt_start.to_numpy()[matched]
        yield pa.record_batch(
            {
                "text_number": text_number.take(matched),
                "start": excerpt_start + start,
                "stop": excerpt_start + stop,
            }
        )


def _remove_spans(given: pa.StructArray) -> pa.StructArray:
    """Remove the repeated spans and their trailing whitespace from each text."""
    texts = given.field("text")
    words = Words.split(texts)
    repeats = Spans.from_arrow(given.field("spans")).merged()
    first_word = words.offsets[repeats.owners]
    text_stops = words.origins[1:] - 1
    next_starts = np.append(words.starts, len(words.content))[
        first_word + repeats.stops
    ]
    starts = words.starts[first_word + repeats.starts]
    stops = np.minimum(next_starts, text_stops[repeats.owners])

    cleaned_texts = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    offsets = repeats.offsets
    for i in np.flatnonzero(np.diff(offsets)):
        span_slice = slice(offsets[i], offsets[i + 1])
        segments = zip(
            [words.origins[i], *stops[span_slice]], [*starts[span_slice], text_stops[i]]
        )
        cleaned_texts[i] = b"".join(
            words.content[start:stop] for start, stop in segments
        )
    return struct_array(
        text=pa.array(cleaned_texts, pa.binary()).view(pa.string()),
        n_words=words.counts,
        n_removed=repeats.covered(),
        repeats=repeats.to_arrow(),
    )
