"""Pack integer ids into 64-bit bitmap blocks so that millions of them can be broadcast.

Each block is one row covering 64 consecutive ids, with one bit per id. Results are exact for any
ids, and denser ids need fewer blocks. Joining to packed ids avoids shuffling wide rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from haulview.functions.aggregates import ordered_values, total
from haulview.functions.columns import quoted
from haulview.operators.broadcasting import fits_broadcast_threshold

# Maximum executor memory for packed ids and their values.
MAX_PACKED_BYTES = 64 * 2**20

_BLOCK_BYTES = 64
_VALUE_BYTES = 8


def is_integer(df: DataFrame, column: str) -> bool:
    """Return whether the column has an integral type and can therefore be packed."""
    return isinstance(df.select(column).schema[0].dataType, IntegralType)


def estimate_block_count(df: DataFrame, column: str) -> Column:
    """Return an aggregate estimating the block count, or null if the column cannot be packed."""
    return (
        F.approx_count_distinct(_block(column))
        if is_integer(df, column)
        else F.lit(None)
    )


def blocks_fit_broadcast(
    spark: SparkSession, block_count: int, value_count: int = 0
) -> bool:
    """Return whether the blocks and values fit in a broadcast. False if broadcasting is disabled."""
    size_bytes = block_count * _BLOCK_BYTES + value_count * _VALUE_BYTES
    return size_bytes <= MAX_PACKED_BYTES and fits_broadcast_threshold(
        spark, _BLOCK_BYTES
    )


def semi_join_packed(df: DataFrame, on: str, ids_df: DataFrame) -> DataFrame:
    """Semi-join ``df`` to the single-column ``ids_df``, which may contain nulls and duplicates."""
    return df.join(
        _broadcast_bitmap_blocks(ids_df.toDF(on), on), _is_in_block(on), "left_semi"
    )


def can_join_packed(lookup_df: DataFrame, key: str) -> bool:
    """Return whether the keys are unique integers that fit in a broadcast with one value each."""
    if not is_integer(lookup_df, key):
        return False
    blocks_df = _build_bitmap_blocks(lookup_df, key, F.count(key).alias("_rows"))
    aggregates = (F.count("*"), total(F.bit_count("_bits")), total("_rows"))
    block_count, key_count, row_count = blocks_df.agg(*aggregates).first()
    return key_count == row_count and blocks_fit_broadcast(
        lookup_df.sparkSession, block_count, row_count
    )


def join_packed(df: DataFrame, lookup_df: DataFrame, key: str, how: str) -> DataFrame:
    """Inner- or left-join ``df`` to a key-value lookup that satisfies ``can_join_packed``."""
    (value_col,) = set(lookup_df.columns) - {key}
    packed_df = _broadcast_bitmap_blocks(
        lookup_df, key, ordered_values(value_col, [key]).alias("_values")
    )
    value_index = F.expr(f"bit_count(_bits & ~shiftleft(-1L, {_bit_offset_sql(key)}))")
    joined_df = df.join(packed_df, _is_in_block(key), how)
    return joined_df.withColumn(value_col, F.get("_values", value_index)).drop(
        *packed_df.columns
    )


def _broadcast_bitmap_blocks(df: DataFrame, key: str, *extra_aggs: Column) -> DataFrame:
    return F.broadcast(_build_bitmap_blocks(df, key, *extra_aggs))


def _build_bitmap_blocks(df: DataFrame, key: str, *extra_aggs: Column) -> DataFrame:
    bitmap = F.expr(f"bit_or(shiftleft(1L, {_bit_offset_sql(key)}))")
    return df.groupBy(_block(key).alias("_block")).agg(
        bitmap.alias("_bits"), *extra_aggs
    )


def _is_in_block(key: str) -> Column:
    return (_block(key) == F.col("_block")) & F.expr(
        f"bit_get(_bits, {_bit_offset_sql(key)}) = 1"
    )


def _block(key: str) -> Column:
    return F.shiftright(F.col(key).cast("long"), 6)


def _bit_offset_sql(key: str) -> str:
    return f"int({quoted(key)} & 63)"
