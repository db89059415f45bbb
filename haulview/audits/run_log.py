"""Metrics and alerts from the run log of multiple sync jobs. Duplicate log entries count once."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulview import defaults
from haulview.functions.aggregates import last_activity, latest_value, total
from haulview.functions.columns import classify, is_true
from haulview.functions.times import (
    HOUR,
    MICROSECOND,
    elapsed,
    timestamp_ntz_literal,
    period_index,
    period_start,
)
from haulview.operators.ordered import previous_non_null, scan_groups
from haulview.sources.scratch import materialize
from haulview.sources.tables import Source, open_source

RUN_KEY = ("target_name", "started_at")
ROW_OUTCOMES = ("inserted", "updated", "skipped")


def outcome_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return hourly and cumulative counts of inserted, updated and skipped rows per target.

    Only successful runs are counted, so a failing job does not appear to make progress.
    """
    successful_runs = open_source(spark, source)["sync_runs"].where("success")
    hourly_counts = (
        successful_runs.select(*RUN_KEY, *ROW_OUTCOMES)
        .distinct()
        .groupBy("target_name", period_start("started_at", HOUR).alias("hour_start"))
        .agg(*(total(outcome).alias(outcome) for outcome in ROW_OUTCOMES))
        .unpivot(["target_name", "hour_start"], ROW_OUTCOMES, "outcome", "row_count")
    )
    cumulative_window = Window.partitionBy("target_name", "outcome").orderBy(
        "hour_start"
    )
    return hourly_counts.withColumn(
        "cumulative_rows", F.sum("row_count").over(cumulative_window)
    )


def run_health_alerts(
    spark: SparkSession,
    source: Source,
    clock: datetime = defaults.CLOCK,
    max_silence: timedelta = defaults.FRESHNESS_LIMIT,
    max_duration: timedelta = defaults.SLOW_CYCLE_THRESHOLD,
) -> DataFrame:
    """Return three alerts per job: down (no recent start), stalled (no recent success) and slow."""
    log_entries = open_source(spark, source)["sync_runs"].where(
        F.col("started_at") < timestamp_ntz_literal(clock)
    )
    is_finished = F.col("finished_at") <= timestamp_ntz_literal(clock)
    duration = elapsed("started_at", "finished_at")
    job_stats = (
        log_entries.select(*RUN_KEY, "finished_at", "success")
        .distinct()
        .groupBy("target_name")
        .agg(
            F.count("*").alias("runs"),
            F.count_if(is_finished & ~F.col("success")).alias("failed_runs"),
            last_activity("started_at").alias("last_started_at"),
            last_activity("finished_at", is_finished & F.col("success")).alias(
                "last_success_at"
            ),
            latest_value(duration, ["started_at"], is_finished).alias("last_seconds"),
        )
    )
    freshness_cutoff = timestamp_ntz_literal(clock - max_silence)
    return job_stats.withColumns(
        {
            "down": F.col("last_started_at") < freshness_cutoff,
            "stalled": ~is_true(F.col("last_success_at") >= freshness_cutoff),
            "slow": is_true(F.col("last_seconds") > max_duration.total_seconds()),
        }
    )


def sync_outages(
    spark: SparkSession,
    source: Source,
    clock: datetime = defaults.CLOCK,
    max_silence: timedelta = defaults.FRESHNESS_LIMIT,
) -> DataFrame:
    """Find each target's outages and count the failed attempts during them.

    An outage is a gap longer than ``max_silence`` since the last successful run.
    """
    log_entries = open_source(spark, source)["sync_runs"]
    is_failed = ~is_true("success")
    event_time = F.when(is_failed, F.col("started_at")).otherwise(F.col("finished_at"))
    run_events = log_entries.select(
        "target_name", event_time.alias("time"), is_failed.alias("failed")
    )
    timeline = materialize(
        run_events.where(F.col("time") < timestamp_ntz_literal(clock)).distinct()
    )

    success_time = F.when(~F.col("failed"), F.col("time"))
    previous_success = previous_non_null(success_time)
    with_previous_success = scan_groups(
        timeline, ["target_name"], ["time", "failed"], since=previous_success
    )
    # A failure belongs to the gap since the last success. A success ends that gap and starts the next.
    gap_starts = F.array_compact(F.array("since", success_time))
    gap_events = with_previous_success.withColumn("gap_start", F.explode(gap_starts))
    gaps = gap_events.groupBy("target_name", "gap_start").agg(
        F.nullif(F.max(success_time), F.col("gap_start")).alias("next_success"),
        F.count_if("failed").alias("failed_attempts"),
    )

    gap_end = F.coalesce("next_success", timestamp_ntz_literal(clock))
    return gaps.where(gap_end - F.col("gap_start") > F.lit(max_silence)).select(
        "target_name",
        "gap_start",
        gap_end.alias("gap_end"),
        elapsed("gap_start", gap_end).alias("gap_seconds"),
        F.isnull("next_success").alias("ongoing"),
        "failed_attempts",
    )


def sync_failure_causes(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize unsuccessful runs by failure type, stage and error, with recovery metrics.

    The stage is inferred from the row counts a run logged. A failure counts as recovered once a
    later run for the same target succeeds.
    """
    failure_type = classify(
        {"killed": F.isnull("success"), "failed": ~F.col("success")}
    )
    stage_conditions = {
        "extract": F.isnull("rows_read"),
        "upsert": F.isnull("inserted"),
    }
    runs = open_source(spark, source)["sync_runs"].select(
        *RUN_KEY,
        failure_type.alias("ending"),
        classify(stage_conditions, default="soft_delete").alias("stage"),
        "error_text",
    )
    runs = materialize(runs.distinct()).withColumn(
        "age", -period_index("started_at", MICROSECOND)
    )

    # Runs are scanned newest first, so previous_non_null returns values from later runs.
    success_start = F.when(F.isnull("ending"), F.col("started_at"))
    runs_with_recovery = scan_groups(
        runs,
        ["target_name"],
        ["age"],
        next_at=previous_non_null("started_at"),
        recovered_at=previous_non_null(success_start),
    )
    failures_by_cause = runs_with_recovery.where(F.isnotnull("ending")).groupBy(
        "ending", "stage", "error_text"
    )
    return failures_by_cause.agg(
        F.count("*").alias("runs"),
        F.count_distinct("target_name").alias("targets"),
        F.min("started_at").alias("first_at"),
        F.max("started_at").alias("last_at"),
        F.count_if(F.col("next_at") == F.col("recovered_at")).alias(
            "recovered_next_run"
        ),
        F.count_if(F.isnull("recovered_at")).alias("unrecovered"),
        F.avg(elapsed("started_at", "recovered_at")).alias("mean_recovery_seconds"),
    )
