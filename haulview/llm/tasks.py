"""Helpers for running NumPy code on size-limited Arrow batches inside Spark tasks."""

import math
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from haulview.functions.columns import ColumnOrName
from haulview.sources.scratch import Workspace

# Text processing needs about 20x the input size in memory, so stay well below Spark's default.
TRANSFER_BYTES = 3 * 2**20
BATCH_BYTES = 2**20

# Number of vectors each task sums during tree aggregation.
FAN_IN = 16

Batch = TypeVar("Batch", pa.Array, pa.RecordBatch)

_ARROW_MAX_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def apply_batch_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, value: ColumnOrName
) -> Column:
    """Apply ``func`` to Arrow batches of ``value``, returning a column of ``return_type``."""

    def run(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in _split_batches([batch])])

    return _apply_arrow_udf(run, return_type, value)


def apply_iterator_udf(
    func: Callable[[Iterator[pa.Array]], Iterator[pa.Array]],
    return_type: str,
    value: ColumnOrName,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Like ``apply_batch_udf``, but for a generator that keeps state across batches."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from func(_split_batches(batches, batch_bytes))
        # The Python worker is reused by other tasks, so release the memory this one used.
        pa.default_memory_pool().release_unused()

    return _apply_arrow_udf(run, return_type, value)


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. It may return any number of rows."""
    _limit_arrow_batch_size(rows.sparkSession)
    return rows.mapInArrow(lambda batches: iter(func(_split_batches(batches))), schema)


def sum_over_partitions(
    rows: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], np.ndarray], size: int
) -> np.ndarray:
    """Sum the vectors of length ``size`` that ``func`` returns for each partition.

    Uses tree aggregation, so each task reads only a few vectors and only the total is collected.
    """

    def serialize_vector(vector: np.ndarray) -> list[pa.RecordBatch]:
        return [pa.record_batch({"vector": [vector.astype(np.float64).tobytes()]})]

    def sum_vectors(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        vectors = (
            np.frombuffer(cell.as_buffer())
            for batch in batches
            for cell in batch["vector"]
        )
        return sum(vectors, np.zeros(size))

    def reduce_partitions(df: DataFrame, reducer: Callable) -> DataFrame:
        return map_batches(
            df, lambda batches: serialize_vector(reducer(batches)), "vector binary"
        )

    with Workspace(rows.sparkSession) as workspace:
        partial_sums = workspace.materialize(reduce_partitions(rows, func))
        num_partitions = partial_sums.count()
        while num_partitions > 1:
            num_partitions = math.ceil(num_partitions / FAN_IN)
            partial_sums = reduce_partitions(
                partial_sums.repartition(num_partitions), sum_vectors
            )
        return sum_vectors(partial_sums.toArrow().to_batches())


def _apply_arrow_udf(func: Callable, return_type: str, value: ColumnOrName) -> Column:
    _limit_arrow_batch_size(SparkSession.active())
    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its output.
    return F.arrow_udf(func, return_type).asNondeterministic()(value)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit."""
    if spark.conf.get(_ARROW_MAX_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_MAX_BYTES_KEY, TRANSFER_BYTES)


def _split_batches(
    batches: Iterable[Batch], max_bytes: int = BATCH_BYTES
) -> Iterator[Batch]:
    """Recursively halve each batch until it fits in ``max_bytes`` or has a single row."""
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > max_bytes:
            yield from _split_batches(
                [batch[: len(batch) // 2], batch[len(batch) // 2 :]], max_bytes
            )
        else:
            yield batch
