"""Pagination, JSON parsing and as-of joins for event histories."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from haulview.functions.aggregates import ordered_values
from haulview.functions.json_text import parse_json_text
from haulview.operators.ordered import position, previous_non_null, scan_groups
from haulview.operators.projection import union_by_name


def paginate_history(
    events_df: DataFrame,
    key: str,
    order_by: Sequence[str],
    record: Column,
    page_size: int,
) -> DataFrame:
    """Split each key's events into ordered arrays of at most ``page_size``: ``key, page, records``.

    No task holds more than one page of a history, regardless of the history's length.
    """
    if page_size <= 0:
        raise ValueError(f"a page must hold at least one event, got {page_size}")
    numbered_df = scan_groups(events_df, [key], order_by, _position=position())
    page = F.expr(f"(_position - 1) div {page_size} + 1").alias("page")
    return numbered_df.groupBy(key, page).agg(
        ordered_values(record, ["_position"]).alias("records")
    )


def explode_history(
    df: DataFrame, key: str, history_col: str, record_schema: StructType
) -> DataFrame:
    """Explode a JSON array into typed rows with ``key``, a 1-based ``step`` and the record fields."""
    elements = F.posexplode(parse_json_text(history_col, ArrayType(record_schema)))
    exploded_df = df.select(key, elements.alias("_index", "_record"))
    return exploded_df.select(
        key, (F.col("_index") + 1).cast("long").alias("step"), "_record.*"
    )


def join_events_asof(
    left_df: DataFrame,
    events_df: DataFrame,
    key: str,
    left_time_col: str,
    event_time_col: str,
) -> DataFrame:
    """Add an ``event`` struct to each left row: its key's latest event at or before its timestamp.

    Both inputs must have a unique ``id``, which breaks ties between events with equal timestamps.
    The inputs are unioned into one timeline per key to avoid joining each row to a full history.
    """
    valid_events_df = events_df.where(F.isnotnull(key) & F.isnotnull(event_time_col))

    def to_timeline(df: DataFrame, time_col: str, struct_col: str) -> DataFrame:
        return df.select(
            key, F.col(time_col).alias("_at"), "id", F.struct("*").alias(struct_col)
        )

    combined_df = union_by_name(
        [
            to_timeline(valid_events_df, event_time_col, "_event"),
            to_timeline(left_df, left_time_col, "_moment"),
        ]
    )
    timeline_df = combined_df.withColumn("_is_moment", F.isnotnull("_moment"))
    filled_df = scan_groups(
        timeline_df,
        [key],
        ["_at", "_is_moment", "id"],
        event=previous_non_null("_event"),
    )
    return filled_df.where("_is_moment").select("_moment.*", "event")
