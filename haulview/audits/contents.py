"""Data quality audits of the source: inactive tables, invalid numeric strings and duplicates."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulview import defaults
from haulview.functions.aggregates import conditional_counts, total
from haulview.functions.columns import classify
from haulview.functions.times import TimeWindow, timestamp_ntz_literal
from haulview.operators.constraints import find_duplicate_keys
from haulview.operators.profiling import union_with_labels, pad_labels
from haulview.operators.projection import union_by_name
from haulview.sources.tables import Source, Tables, open_source, source_column

WHOLE_NUMBER = r"[+-]?[0-9]{1,18}"
DECIMAL_NUMBER = WHOLE_NUMBER + r"(\.[0-9]{1,6})?"

# String columns that look numeric, mapped to the pattern a value must match to be cast safely.
NUMERIC_STRING_PATTERNS = {
    "trailers.empty_weight": DECIMAL_NUMBER,
    "people.phone": WHOLE_NUMBER,
    "loadgenerators.mobile": WHOLE_NUMBER,
    "requests.phone_receives": WHOLE_NUMBER,
    "requests.ingresoid_remesa": WHOLE_NUMBER,
    "requests.ingresoid_manifest": WHOLE_NUMBER,
}

# Columns assumed to be unique, although the source has no unique constraint on them.
CANDIDATE_KEYS = (
    "vehicles.placa",
    "trailers.placa",
    "people.document",
    "loadgenerators.document",
    "consecutive_ministries.request_id",
    "consecutive_ministries.consecutive_manifest",
)

# Each table's activity timestamp column. Tables without one use the parent request's created_at.
ACTIVITY_TIME_COLUMNS = {
    "requests": "created_at",
    "bookings": "created_at",
    "status_events": "created_at",
    "comply_destinations": "date_comply",
    "consecutive_ministries": None,
    "liquidations": None,
}


def table_activity(
    spark: SparkSession,
    source: Source,
    clock: datetime = defaults.CLOCK,
    days: int = 30,
) -> DataFrame:
    """Count recent, future-dated and undated rows per table to find inactive tables."""
    tables = open_source(spark, source)
    counts_by_table = {
        name: _row_counts_by_time(tables, name, time_column)
        for name, time_column in ACTIVITY_TIME_COLUMNS.items()
    }
    row_counts = union_with_labels(counts_by_table, "table_name", "time", "row_count")
    is_recent = TimeWindow.trailing(clock, days).contains("time")
    activity = (
        pad_labels(row_counts, "table_name", counts_by_table)
        .groupBy("table_name")
        .agg(
            total("row_count").alias("total_rows"),
            total("row_count", is_recent).alias("recent_rows"),
            total("row_count", F.col("time") >= timestamp_ntz_literal(clock)).alias(
                "future_rows"
            ),
            total("row_count", F.isnull("time")).alias("undated_rows"),
            F.max("time").alias("newest_at"),
        )
    )
    return activity.withColumn("inactive", F.col("recent_rows") == 0)


def type_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the values in each numeric-looking string column that a numeric cast would lose."""
    tables = open_source(spark, source)

    def classify_values(column: str, pattern: str) -> DataFrame:
        text = F.trim("value")
        conditions = {
            "null": text.isNull(),
            "blank": text == "",
            "fitting": text.rlike(rf"\A{pattern}\z"),
        }
        return (
            source_column(tables, column)
            .toDF("value")
            .select("value", classify(conditions, "unfit"))
        )

    values_by_column = {
        column: classify_values(column, pattern)
        for column, pattern in NUMERIC_STRING_PATTERNS.items()
    }
    values = union_with_labels(values_by_column, "column_name", "value", "kind")
    kind_filters = {
        f"{k}_values": F.col("kind") == k for k in ("null", "blank", "fitting", "unfit")
    }
    return (
        pad_labels(values, "column_name", values_by_column)
        .groupBy("column_name")
        .agg(
            F.count("kind").alias("total_rows"),
            *conditional_counts(kind_filters),
            F.min(F.when(kind_filters["unfit_values"], F.col("value"))).alias(
                "first_unfit"
            ),
        )
    )


def duplicate_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate values in columns that are assumed to be unique."""
    tables = open_source(spark, source)

    def find_duplicates(key_name: str) -> DataFrame:
        table, column = key_name.split(".")
        id_bounds = (F.min("id").alias("first_id"), F.max("id").alias("last_id"))
        return find_duplicate_keys(tables[table], [column], *id_bounds).select(
            F.lit(key_name).alias("key_name"),
            F.col(column).cast("string").alias("key_value"),
            "occurrences",
            "first_id",
            "last_id",
        )

    return union_by_name(map(find_duplicates, CANDIDATE_KEYS))


def _row_counts_by_time(
    tables: Tables, table_name: str, time_column: str | None
) -> DataFrame:
    if time_column:
        return tables[table_name].selectExpr(time_column, "1L")
    per_request = tables[table_name].groupBy(F.col("request_id").alias("id")).count()
    return per_request.join(tables["requests"], "id", "left").select(
        "created_at", "count"
    )
