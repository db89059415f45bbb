"""Process mining reports on the event log: transitions, path variants, backlogs and outcomes."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulview import defaults
from haulview.functions.aggregates import latest_value, concat_ordered, total
from haulview.functions.columns import is_distinct_from
from haulview.functions.times import DAY, day_of, elapsed, date_literal, week_of
from haulview.operators.absorption import absorption_probabilities
from haulview.operators.histories import join_events_asof
from haulview.operators.joins import (
    Lookup,
    join_many_to_one,
    keep_columns,
    join_required_lookup,
)
from haulview.operators.ordered import (
    group_last,
    group_sum,
    position,
    previous_non_null,
    running_sum,
    scan_groups,
)
from haulview.operators.quantiles import exact_percentiles
from haulview.plans.statuses import (
    CANCELLED,
    CLOSED,
    DELIVERED,
    EVENT_ORDER,
    OLD_STATUS,
    STATUS,
)
from haulview.sources.scratch import materialize
from haulview.sources.tables import Source, Tables, open_source

PATH_SEPARATOR = ">"
EVENTS_PER_PATH_PIECE = 10_000

# Accuracy for percentile_approx: the relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def status_dwell_times(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the frequency and dwell time statistics of each status transition."""
    events = _status_changes(open_source(spark, source))
    previous_event = previous_non_null(F.struct(STATUS, "created_at"))
    transitions = (
        scan_groups(events, ["request_id"], EVENT_ORDER, before=previous_event)
        .where(F.isnotnull("before"))
        .select(
            F.col(f"before.{STATUS}").alias("from_status_id"),
            F.col(STATUS).alias("to_status_id"),
            elapsed("before.created_at", "created_at").alias("seconds"),
            "id",
        )
    )
    summary = exact_percentiles(
        materialize(transitions),
        ["from_status_id", "to_status_id"],
        "seconds",
        "id",
        {"median_seconds": 0.5, "p90_seconds": 0.9, "max_seconds": 1.0},
        [F.count("*").alias("step_count"), F.avg("seconds").alias("mean_seconds")],
    )
    outgoing_count = F.sum("step_count").over(Window.partitionBy("from_status_id"))
    return summary.select(
        "from_status_id",
        "to_status_id",
        "step_count",
        (F.col("step_count") / outgoing_count).alias("share"),
        "mean_seconds",
        "median_seconds",
        "p90_seconds",
        "max_seconds",
    )


def status_path_variants(spark: SparkSession, source: Source) -> DataFrame:
    """Rank the distinct status paths of closed and cancelled requests by request count."""
    paths = _finished_paths(_status_changes(open_source(spark, source)))
    variants = materialize(
        paths.groupBy("status_path").agg(
            F.count("*").alias("request_count"), F.avg("seconds").alias("mean_seconds")
        )
    )
    # Paths of equal frequency share a rank, so it is enough to rank the frequencies.
    frequencies = scan_groups(
        variants.groupBy("request_count").agg(F.count("*").alias("paths")),
        [],
        ["request_count"],
        at_most_as_common=running_sum("paths"),
        all_paths=group_sum("paths"),
        all_requests=group_sum(F.col("paths") * F.col("request_count")),
    )
    ranked = join_many_to_one(
        variants, frequencies, "request_count", row_id="status_path"
    )
    return ranked.selectExpr(
        "status_path",
        "request_count",
        "request_count / all_requests AS share",
        "all_paths - at_most_as_common + 1 AS path_rank",
        "mean_seconds",
    )


def daily_status_backlog(
    spark: SparkSession,
    source: Source,
    start: datetime = defaults.HISTORY_START,
    clock: datetime = defaults.CLOCK,
    idle_days: int = 2,
) -> DataFrame:
    """Count total and idle requests per status at the end of each past day.

    Events are deduplicated to the latest per request and day, then counted per date range. Only
    the aggregated ranges are exploded into days, which avoids a row per request per day.
    """
    tables = open_source(spark, source)
    first_day = start.date()
    last_day = clock.date() - DAY
    # Clamp older events to a single date, since they are all idle by the first day.
    day = F.greatest(
        day_of("created_at"), date_literal(first_day - idle_days * DAY)
    ).alias("day")
    end_of_day_statuses = (
        _status_changes(tables)
        .where(day_of("created_at") <= date_literal(last_day))
        .groupBy("request_id", day)
        .agg(latest_value(STATUS, EVENT_ORDER).alias(STATUS))
        .join(
            tables["requests"].selectExpr("id AS request_id"), "request_id", "left_semi"
        )
    )
    next_change = F.lead("day").over(Window.partitionBy("request_id").orderBy("day"))
    valid_to = F.coalesce(F.date_sub(next_change, 1), date_literal(last_day))
    ranges = (
        end_of_day_statuses.withColumn("until", valid_to)
        .groupBy(STATUS, "day", "until")
        .count()
    )

    return (
        ranges.withColumn(
            "days_waited", F.explode(F.expr("sequence(0, datediff(until, day))"))
        )
        .withColumn("backlog_day", F.date_add("day", "days_waited"))
        .where(F.col("backlog_day") >= date_literal(first_day))
        .groupBy("backlog_day", STATUS)
        .agg(
            total("count").alias("request_count"),
            total("count", F.col("days_waited") >= idle_days).alias("idle_count"),
        )
    )


def status_at_delivery(spark: SparkSession, source: Source) -> DataFrame:
    """Return the request status as of each delivery confirmation, to detect early confirmations."""
    tables = open_source(spark, source)
    deliveries = tables["comply_destinations"].select("id", "request_id", "date_comply")
    events = _status_changes(tables)
    return join_events_asof(
        deliveries, events, "request_id", "date_comply", "created_at"
    ).select(
        F.col("id").alias("delivery_id"),
        "request_id",
        "date_comply",
        F.col("event.id").alias("event_id"),
        f"event.{STATUS}",
        elapsed("event.created_at", "date_comply").alias("age_seconds"),
    )


def approx_milestone_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate quantiles of the time to first reach each status, by request creation week."""
    tables = open_source(spark, source)
    first_reached = (
        _status_changes(tables)
        .groupBy("request_id", STATUS)
        .agg(F.min("created_at").alias("reached_at"))
    )
    milestones = join_required_lookup(
        first_reached,
        Lookup(tables["requests"], "request_id", keep_columns("created_at")),
    )
    probabilities = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
    duration = elapsed("created_at", "reached_at")
    quantiles = F.percentile_approx(
        duration, list(probabilities.values()), QUANTILE_ACCURACY
    )
    return milestones.groupBy(week_of("created_at").alias("week_start"), STATUS).agg(
        F.count("*").alias("request_count"),
        *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
    )


def status_outcome_odds(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate delivery and cancellation probabilities per carrier and status from past events."""
    tables = open_source(spark, source)
    transitions = (
        tables["status_events"]
        .selectExpr("request_id", f"{OLD_STATUS} AS state", f"{STATUS} AS next_state")
        .where("state <> next_state")
        .groupBy("request_id", "state", "next_state")
        .agg(F.count("*").alias("move_count"))
    )
    carrier_lookup = Lookup(
        tables["requests"], "request_id", keep_columns("transport_company_id")
    )
    absorbing_states = {"p_delivered": DELIVERED, "p_cancelled": CANCELLED}
    probabilities = absorption_probabilities(
        join_required_lookup(transitions, carrier_lookup),
        "transport_company_id",
        absorbing_states,
    )
    return probabilities.withColumnRenamed("state", "status_id")


def _status_changes(tables: Tables) -> DataFrame:
    """Return events with non-null request and status IDs, without validating either foreign key."""
    events = tables["status_events"].select("request_id", *EVENT_ORDER, STATUS)
    return events.where(F.isnotnull("request_id") & F.isnotnull(STATUS))


def _finished_paths(events: DataFrame) -> DataFrame:
    """Return the ``status_path`` and duration in ``seconds`` of each finished request.

    Unfinished requests and consecutive duplicate statuses are filtered out before aggregation.
    Long paths are concatenated in chunks.
    """
    scanned = scan_groups(
        events,
        ["request_id"],
        EVENT_ORDER,
        place=position(),
        before=previous_non_null(STATUS),
        ending=group_last(F.struct(STATUS, "created_at")),
    )
    transitions = scanned.where(
        F.col("ending")[STATUS].isin(CLOSED, CANCELLED)
        & is_distinct_from(STATUS, "before")
    )
    chunk_id = F.expr(f"place div {EVENTS_PER_PATH_PIECE} AS piece")
    chunks = transitions.groupBy("request_id", chunk_id).agg(
        concat_ordered(F.col(STATUS).cast("string"), ["place"], PATH_SEPARATOR).alias(
            "text"
        ),
        F.max(elapsed("created_at", "ending.created_at")).alias("seconds"),
    )
    return chunks.groupBy("request_id").agg(
        concat_ordered("text", ["piece"], PATH_SEPARATOR).alias("status_path"),
        F.max("seconds").alias("seconds"),
    )
