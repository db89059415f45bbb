"""Deduplication that keeps the highest-ranked row per key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulview.functions.aggregates import latest_value
from haulview.functions.columns import ColumnOrName


def get_top_row_per_key(df: DataFrame, key: str, *order_by: ColumnOrName) -> DataFrame:
    """Return the entire row, including nulls, with the greatest ``order_by`` values per key.

    Uses an aggregate instead of a window, so each task shuffles at most one row per key.
    """
    top_rows = df.groupBy(key).agg(latest_value(F.struct("*"), order_by).alias("_best"))
    return top_rows.select(
        key, *(f"_best.{name}" for name in df.columns if name != key)
    )


def deduplicate_prefer_complete(
    df: DataFrame, key: str, required_col: str, row_id: str = "id"
) -> DataFrame:
    """Keep one row per key, preferring a non-null ``required_col``, then the highest ``row_id``."""
    return get_top_row_per_key(df, key, F.isnotnull(required_col), row_id)


def deduplicate_prefer_active(
    df: DataFrame, key: str, annulled_at_col: str, row_id: str = "id"
) -> DataFrame:
    """Keep one row per key, preferring rows that are not annulled, then the highest ``row_id``."""
    return get_top_row_per_key(df, key, F.isnull(annulled_at_col), row_id)
