"""Size-based broadcast hints. Larger DataFrames fall back to a shuffle join."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Maximum total size of a catalog's source files for it to be broadcast.
MAX_CATALOG_BYTES = 8 * 2**20

# Broadcast size of a row with one key and one value.
NARROW_BYTES = 32

_COMPRESSION_RATIO = 3
_UNIT_BYTES = {"": 1, "k": 2**10, "m": 2**20, "g": 2**30, "t": 2**40}


def fits_broadcast_threshold(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether ``size_bytes`` is within the session's broadcast join threshold."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgt]?)b?", threshold).groups()
    return size_bytes <= int(amount) * _UNIT_BYTES[unit]


def broadcast_if_small(
    df: DataFrame, row_count: int, row_bytes: int = NARROW_BYTES
) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame of known row count if it fits the threshold."""
    return (
        F.broadcast(df)
        if fits_broadcast_threshold(df.sparkSession, row_count * row_bytes)
        else df
    )


def broadcast_if_small_inputs(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame's inputs total at most ``MAX_CATALOG_BYTES``.

    Spark estimates join size as the product of both sides, so without a hint it would shuffle a
    large table to join it to a chain of catalogs. ``df`` must not have more rows than its inputs.
    """
    return F.broadcast(df) if _input_bytes(df) <= MAX_CATALOG_BYTES else df


def may_need_shuffle(df: DataFrame) -> bool:
    """Return whether the DataFrame's inputs are too large to guarantee an automatic broadcast."""
    return not fits_broadcast_threshold(
        df.sparkSession, _input_bytes(df) * _COMPRESSION_RATIO
    )


def _input_bytes(df: DataFrame) -> int:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))
