"""Audits of the event log: ordering, initial events, payload size and late-arriving events."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulview import defaults
from haulview.functions.aggregates import conditional_counts, total
from haulview.functions.columns import classify, is_distinct_from
from haulview.functions.json_text import json_text
from haulview.functions.times import DAY, TimeWindow, day_of
from haulview.operators.joins import (
    CatalogLookup,
    Lookup,
    join_rollups,
    join_required_lookup,
)
from haulview.operators.ordered import preceding_max, previous_non_null, scan_groups
from haulview.operators.preference import get_top_row_per_key
from haulview.operators.projection import project_columns, union_by_name
from haulview.plans.rollups import decode_events, event_record
from haulview.plans.statuses import EVENT_ORDER, OLD_STATUS, STATUS
from haulview.sources.scratch import materialize
from haulview.sources.tables import Source, open_source

CANDIDATE_WINDOW_DAYS = (1, 3, 7, 14, 30)


def genesis_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Check that each request has exactly one initial event and that it comes first.

    An initial event (``genesis`` in the output) is one with no previous status.
    """
    tables = open_source(spark, source)
    is_initial_event = F.isnull(OLD_STATUS)
    event_stats = (
        tables["status_events"]
        .groupBy("request_id")
        .agg(
            F.count("*").alias("event_count"),
            F.count_if(is_initial_event).alias("genesis_count"),
            F.min_by(is_initial_event, F.struct(*EVENT_ORDER)).alias("genesis_first"),
        )
    )
    requests = tables["requests"].selectExpr("id AS request_id")
    request_stats = join_rollups(
        requests, "request_id", "request_id", event_stats
    ).fillna(0)
    failure_conditions = {
        "no_events": F.col("event_count") == 0,
        "no_genesis": F.col("genesis_count") == 0,
        "several_genesis": F.col("genesis_count") > 1,
        "genesis_not_first": ~F.col("genesis_first"),
    }
    return request_stats.withColumn(
        "verdict", classify(failure_conditions, default="ok")
    ).drop("genesis_first")


def event_order_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count status chain breaks, late-arriving events and duplicate events per request.

    An event breaks the chain if its old status differs from the previous event's new status. It is
    late if an event with a later timestamp arrived before it.
    """
    events = open_source(spark, source)["status_events"].where(
        F.isnotnull("request_id")
    )
    pruned_events = materialize(events.drop("comment"))

    by_event_time = scan_groups(
        pruned_events,
        ["request_id"],
        EVENT_ORDER,
        before=previous_non_null(F.struct(STATUS)),
    )
    breaks_chain = F.isnotnull("before") & is_distinct_from(
        OLD_STATUS, f"before.{STATUS}"
    )
    by_arrival = scan_groups(
        pruned_events, ["request_id"], ["id"], newest=preceding_max("created_at")
    )
    is_late = F.col("created_at") < F.col("newest")
    event_occurrences = events.groupBy(*events.drop("id").columns).count()

    findings = union_by_name(
        [
            event_occurrences.selectExpr(
                "request_id", "count AS event_count", "count - 1 AS reposts"
            ),
            by_event_time.where(breaks_chain).selectExpr(
                "request_id", "1 AS chain_breaks"
            ),
            by_arrival.where(is_late).selectExpr("request_id", "1 AS late_events"),
        ]
    )
    count_columns = ("event_count", "chain_breaks", "late_events", "reposts")
    return findings.groupBy("request_id").agg(
        *(total(name).alias(name) for name in count_columns)
    )


def history_payload_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile JSON history sizes by request creation day for storage planning.

    Sizes are summed per event without building the full payload, so any history can be measured.
    """
    tables = open_source(spark, source)
    # Add one byte per element for its comma or closing bracket, plus one for the opening bracket.
    history_bytes = F.sum(F.octet_length(json_text(event_record())) + 1) + 1
    payload_sizes = (
        decode_events(tables["status_events"], tables["requeststatuses"])
        .groupBy(F.col("request_id").alias("id"))
        .agg(F.count("*").alias("events"), history_bytes.alias("bytes"))
    )
    return (
        tables["requests"]
        .join(payload_sizes, "id")
        .groupBy(day_of("created_at").alias("created_day"))
        .agg(
            F.count("*").alias("request_count"),
            F.avg("events").alias("mean_events"),
            F.max("events").alias("max_events"),
            F.avg("bytes").alias("mean_bytes"),
            F.max("bytes").alias("max_bytes"),
        )
    )


def status_mismatch_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find requests whose status differs from the latest known status in their event log."""
    tables = open_source(spark, source)
    events = tables["status_events"].select("request_id", *EVENT_ORDER, STATUS)
    matched_events = join_required_lookup(
        events, CatalogLookup(tables["requeststatuses"], STATUS, status_name="name")
    )
    latest_events = project_columns(
        get_top_row_per_key(matched_events, "request_id", *EVENT_ORDER),
        {
            "request_id": "request_id",
            "event_id": "id",
            "event_status_id": STATUS,
            "event_status": "status_name",
            "event_at": "created_at",
        },
    )
    request_statuses = project_columns(
        tables["requests"], {"request_id": "id", "own_status_id": STATUS}
    )
    return request_statuses.join(latest_events, "request_id").where(
        is_distinct_from("own_status_id", "event_status_id")
    )


def window_length_coverage(
    spark: SparkSession,
    source: Source,
    clock: datetime = defaults.CLOCK,
    candidates: Sequence[int] = CANDIDATE_WINDOW_DAYS,
) -> DataFrame:
    """For each window length, count the events a sync would miss and the requests it would read.

    An event is missed if its request had already aged out of the window when it occurred.
    """
    tables = open_source(spark, source)
    request_lookup = Lookup(tables["requests"], "request_id", requested_at="created_at")
    request_age = F.col("created_at") - F.col("requested_at")
    missed_conditions = {
        f"missed_{days}": request_age > F.lit(days * DAY) for days in candidates
    }
    per_request = (
        join_required_lookup(tables["status_events"], request_lookup)
        .groupBy("request_id")
        .agg(F.count("*").alias("events"), *conditional_counts(missed_conditions))
    )

    def build_coverage_metrics(days: int) -> Column:
        missed = F.col(f"missed_{days}")
        in_window = TimeWindow.trailing(clock, days).contains("created_at")
        return F.struct(
            F.lit(days).alias("window_days"),
            total(missed).alias("missed_events"),
            F.count_if(missed > 0).alias("affected_requests"),
            F.try_divide(total(missed), total("events")).alias("missed_share"),
            F.count_if(in_window).alias("window_requests"),
        )

    combined = union_by_name([per_request, tables["requests"].select("created_at")])
    return combined.agg(
        F.array(*map(build_coverage_metrics, candidates)).alias("all")
    ).select(F.inline("all"))
