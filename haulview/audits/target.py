"""Audits of a sync target against its source: count reconciliation, freshness and drift."""

import logging
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulview import defaults
from haulview.functions.aggregates import conditional_counts, total
from haulview.functions.columns import is_distinct_from, is_true
from haulview.functions.fingerprint import column_changes
from haulview.functions.times import TimeWindow, day_of, elapsed, timestamp_ntz_literal
from haulview.operators.changes import is_live, filter_live_rows
from haulview.operators.profiling import pad_labels
from haulview.operators.projection import union_by_name
from haulview.sources.schemas import REQUESTS
from haulview.sources.scratch import output_folder, write_table
from haulview.sources.tables import (
    Overlay,
    Source,
    Tables,
    open_source,
    get_requests_in_window,
)
from haulview.sync.polls import poll_history_window
from haulview.sync.targets import Target

log = logging.getLogger(__name__)

# Allowed source/target row count difference, since the source keeps changing between sync cycles.
COUNT_TOLERANCE = 5


def with_target(tables: Tables, target: Target) -> Tables:
    """Overlay a live target on the source as ``stored_requests``, and its run log as ``sync_runs``.

    Key, timestamp and run audits work on any target. Audits of other columns require the target
    to be an untransformed copy of the source.
    """
    layout = target.layout
    column_mapping = {
        layout.key: "id",
        layout.created_at: "created_at",
        layout.synced_at: "synced_at",
    }
    target_rows = (
        target.read().drop(layout.surrogate_id).withColumnsRenamed(column_mapping)
    )
    return Overlay(tables, stored_requests=target_rows, sync_runs=target.run_log.read())


def verify_release(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    clock: datetime = defaults.CLOCK,
    window_days: int = defaults.WINDOW_DAYS,
    tolerance: int = COUNT_TOLERANCE,
    max_lag: timedelta = defaults.FRESHNESS_LIMIT,
) -> DataFrame:
    """Validate a running sync and write the pass/fail result and its metrics to a directory.

    It passes if the window's row counts match within ``tolerance``, the target has no duplicate
    keys and its lag is at most ``max_lag``.
    """
    tables = open_source(spark, source)
    window = TimeWindow.trailing(clock, window_days)
    flagged_rows = union_by_name(
        [
            get_requests_in_window(tables, window).selectExpr(
                "id", "true AS in_source"
            ),
            tables["stored_requests"]
            .withColumn("in_target", window.contains("created_at") & is_live())
            .selectExpr("id", "in_target", "true AS stored", "synced_at"),
        ]
    )
    per_id = flagged_rows.groupBy("id").agg(
        *_flag_counts("in_source", "in_target", "stored"),
        F.max("synced_at").alias("synced_at"),
    )
    metrics = per_id.agg(
        *_reconciliation_metrics(),
        F.count_if(F.col("stored") > 1).alias("repeated_ids"),
        *_freshness_metrics(clock),
    )
    passed = (
        (F.abs("difference") <= tolerance)
        & (F.col("repeated_ids") == 0)
        & (F.col("lag_seconds") <= max_lag.total_seconds())
    )
    result = metrics.withColumn("passed", is_true(passed))
    saved_result = write_table(result, output_folder(spark, output_dir, "verification"))
    log.info("verification at %s: %s", clock, saved_result.first().asDict())
    return saved_result


def reconcile_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Compare source and live target counts by creation day to find days that need a backfill."""
    tables = open_source(spark, source)

    def flag_rows(df: DataFrame, flag: str) -> DataFrame:
        return df.select(
            "id", day_of("created_at").alias("created_day"), F.lit(True).alias(flag)
        )

    flagged_dfs = [
        flag_rows(tables["requests"], "in_source"),
        flag_rows(filter_live_rows(tables["stored_requests"]), "in_target"),
    ]
    per_id = (
        union_by_name(flagged_dfs)
        .groupBy("created_day", "id")
        .agg(*_flag_counts("in_source", "in_target"))
    )
    daily_metrics = per_id.groupBy("created_day").agg(*_reconciliation_metrics())
    return daily_metrics.withColumn(
        "balanced", F.expr("missing_ids = 0 AND extra_ids = 0")
    )


def target_freshness(
    spark: SparkSession,
    source: Source,
    clock: datetime = defaults.CLOCK,
    max_lag: timedelta = defaults.FRESHNESS_LIMIT,
) -> DataFrame:
    """Return the time since each carrier's rows last changed in the target.

    A successful cycle with no changes does not reset the lag; see ``run_health_alerts`` for liveness.
    """
    target_rows = open_source(spark, source)["stored_requests"]
    by_carrier = target_rows.groupBy("transport_company_id")
    freshness = by_carrier.agg(
        F.count("*").alias("stored_rows"), *_freshness_metrics(clock)
    )
    return freshness.withColumn("stale", F.col("lag_seconds") > max_lag.total_seconds())


def frozen_row_drift(
    spark: SparkSession, source: Source, window: TimeWindow = defaults.WINDOW
) -> DataFrame:
    """Find live target rows older than the window that were later changed or deleted at the source."""
    tables = open_source(spark, source)
    is_before_window = F.col("created_at") < timestamp_ntz_literal(window.start)
    historical_rows = filter_live_rows(tables["stored_requests"]).where(
        is_before_window
    )
    joined = historical_rows.select(
        "id", F.struct(*REQUESTS.names).alias("stored"), "synced_at"
    ).join(tables["requests"].select("id", F.struct("*").alias("source")), "id", "left")
    exists_in_source = F.isnotnull("source")
    changed_columns = column_changes("stored", "source", REQUESTS.names)["column_name"]
    return joined.where(is_distinct_from("stored", "source")).select(
        "id",
        F.when(exists_in_source, "changed").otherwise("removed").alias("drift"),
        F.when(exists_in_source, F.array_join(changed_columns, ",")).alias(
            "changed_columns"
        ),
        F.col("stored.requeststatus_id").alias("stored_status_id"),
        F.col("source.requeststatus_id").alias("source_status_id"),
        "synced_at",
    )


def changed_columns_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Count each column's changes between polls, and how many leave ``updated_at`` unchanged."""
    polls = open_source(spark, source)["request_polls"].distinct()
    snapshots = polls.select("id", "polled_at", F.struct(*REQUESTS.names).alias("now"))
    snapshot_pairs = snapshots.withColumn(
        "before", F.lag("now").over(poll_history_window())
    )

    compared_columns = [name for name in REQUESTS.names if name != "id"]
    changes = snapshot_pairs.where("before <> now").select(
        F.inline(column_changes("before", "now", compared_columns)),
        F.expr("before.updated_at <=> now.updated_at AS silent"),
    )
    return (
        pad_labels(changes, "column_name", compared_columns)
        .groupBy("column_name")
        .agg(
            F.count("silent").alias("changes"),
            *_flag_counts("filled", "cleared", "silent"),
        )
    )


def _flag_counts(*flags: str) -> list[Column]:
    return conditional_counts({flag: flag for flag in flags})


def _reconciliation_metrics() -> list[Column]:
    """Build reconciliation aggregates over per-id ``in_source`` and ``in_target`` row counts."""
    return [
        total("in_source").alias("source_rows"),
        total("in_target").alias("live_rows"),
        (total("in_target") - total("in_source")).alias("difference"),
        F.count_if(F.expr("in_source > 0 AND in_target = 0")).alias("missing_ids"),
        F.count_if(F.expr("in_target > 0 AND in_source = 0")).alias("extra_ids"),
    ]


def _freshness_metrics(clock: datetime) -> list[Column]:
    last_synced_at = F.max("synced_at")
    return [
        last_synced_at.alias("last_synced_at"),
        elapsed(last_synced_at, timestamp_ntz_literal(clock)).alias("lag_seconds"),
    ]
