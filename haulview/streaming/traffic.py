"""Streaming aggregations over status events: counts per period and stalled request detection."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from haulview import defaults
from haulview.functions.times import HOUR, elapsed, timestamp_ntz_literal, period_start
from haulview.plans.statuses import (
    CANCELLED,
    CLOSED,
    DELIVERED,
    EVENT_ORDER,
    OLD_STATUS,
    STATUS,
)
from haulview.sources.day_table import DayPartitionedTable
from haulview.sources.schemas import LONG, TIME, table_schema
from haulview.sources.tables import Source, open_source
from haulview.streaming.queries import StreamSettings
from haulview.streaming.replay import Replay
from haulview.streaming.sinks import upsert_rows

COUNTING_PERIOD = timedelta(minutes=15)
MAX_INACTIVITY = timedelta(hours=24)

STATUS_COUNTS = table_schema(
    period_start=TIME,
    requeststatus_id=LONG,
    event_count=LONG,
    genesis_count=LONG,
    last_event_at=TIME,
)
OPEN_REQUESTS = table_schema(
    request_id=LONG, event_id=LONG, requeststatus_id=LONG, last_event_at=TIME
)


def status_counts_table(spark: SparkSession, path: str) -> DayPartitionedTable:
    """Return the sink table for ``start_status_counts``."""
    return DayPartitionedTable(
        spark, path, STATUS_COUNTS, "period_start", sort_by=["period_start"]
    )


def open_requests_table(spark: SparkSession, path: str) -> DayPartitionedTable:
    """Return the sink table for ``start_open_requests``."""
    return DayPartitionedTable(
        spark, path, OPEN_REQUESTS, "last_event_at", sort_by=["request_id"]
    )


def start_status_counts(
    events: DataFrame, table: DayPartitionedTable, settings: StreamSettings
) -> StreamingQuery:
    """Maintain counts of all events and of initial events per status and 15-minute period."""
    period = period_start("created_at", COUNTING_PERIOD).alias("period_start")
    counts = events.groupBy(period, STATUS).agg(
        F.count("*").alias("event_count"),
        F.count_if(F.isnull(OLD_STATUS)).alias("genesis_count"),
        F.max("created_at").alias("last_event_at"),
    )

    def upsert_batch(updates: DataFrame, batch_id: int) -> None:
        upsert_rows(table, updates, ["period_start", STATUS])

    return settings.start(
        table.spark, counts.writeStream.outputMode("update").foreachBatch(upsert_batch)
    )


def start_open_requests(
    events: DataFrame, table: DayPartitionedTable, settings: StreamSettings
) -> StreamingQuery:
    """Maintain the latest event per open request, deleting requests that reach a terminal status.

    Finished requests remain in the streaming state, so a late-arriving older event cannot reopen
    one.
    """
    latest_events = (
        events.where(F.isnotnull("request_id") & F.isnotnull(STATUS))
        .groupBy("request_id")
        .agg(F.max(F.struct(*EVENT_ORDER, STATUS)).alias("event"))
        .selectExpr(
            "request_id",
            "event.id AS event_id",
            f"event.{STATUS}",
            "event.created_at AS last_event_at",
        )
    )

    def upsert_batch(updates: DataFrame, batch_id: int) -> None:
        is_open = ~F.col(STATUS).isin(DELIVERED, CLOSED, CANCELLED)
        upsert_rows(table, updates, ["request_id"], keep=is_open)

    return settings.start(
        table.spark,
        latest_events.writeStream.outputMode("update").foreachBatch(upsert_batch),
    )


def find_stalled_requests(
    open_requests: DataFrame,
    requests: DataFrame,
    clock: datetime,
    max_inactivity: timedelta = MAX_INACTIVITY,
) -> DataFrame:
    """Return open requests that exist in the source and are inactive beyond ``max_inactivity``."""
    inactive = open_requests.where(
        F.col("last_event_at") < timestamp_ntz_literal(clock - max_inactivity)
    )
    stalled = inactive.join(
        requests.selectExpr("id AS request_id"), "request_id", "left_semi"
    )
    inactive_hours = elapsed("last_event_at", timestamp_ntz_literal(clock), HOUR).alias(
        "silent_hours"
    )
    return stalled.select(*OPEN_REQUESTS.names, inactive_hours)


def stream_status_counts(
    spark: SparkSession, source: Source, work_dir: str | None = None
) -> DataFrame:
    """Replay the event log into a table of counts per status and period, and return that table."""
    replay = Replay(spark, work_dir)
    events = replay.inbox("events", open_source(spark, source)["status_events"], "id")
    table = status_counts_table(spark, replay.output_dir)
    replay.run(lambda: start_status_counts(events.stream(), table, replay.settings))
    return table.read().select(*STATUS_COUNTS.names)


def stream_stalled_requests(
    spark: SparkSession,
    source: Source,
    work_dir: str | None = None,
    clock: datetime = defaults.CLOCK,
) -> DataFrame:
    """Replay the event log up to ``clock`` and return the open requests that have stalled."""
    tables = open_source(spark, source)
    replay = Replay(spark, work_dir)
    events = replay.inbox("events", tables["status_events"], "id").stream()
    past_events = events.where(F.col("created_at") < timestamp_ntz_literal(clock))
    table = open_requests_table(spark, replay.output_dir)
    replay.run(lambda: start_open_requests(past_events, table, replay.settings))
    return find_stalled_requests(table.read(), tables["requests"], clock)
