"""Event-driven refresh of wide rows between scheduled sync cycles."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from haulview import defaults
from haulview.functions.times import TimeWindow
from haulview.operators.preference import get_top_row_per_key
from haulview.operators.projection import union_by_name
from haulview.operators.scoping import KeyScope
from haulview.plans.schema import KEY
from haulview.plans.snapshot import build_snapshot
from haulview.sources.scratch import Workspace
from haulview.sources.tables import (
    Overlay,
    Source,
    Tables,
    open_source,
    reopen_source,
    get_requests_in_window,
    read_partitioned_by_range,
)
from haulview.streaming.queries import StreamSettings
from haulview.streaming.replay import LandingFolder, Replay
from haulview.streaming.sinks import start_sync_sink
from haulview.sync.cycle import upsert
from haulview.sync.targets import Target
from haulview.sync.wide import wide_target


def start_refresh(
    events: LandingFolder,
    source: Source,
    target: Target,
    settings: StreamSettings,
    window_days: int = defaults.WINDOW_DAYS,
    clock: Callable[[], datetime] = datetime.now,
) -> StreamingQuery:
    """Rebuild and upsert wide rows for only the requests affected by each micro-batch of events.

    Each row is built from the request's full event history: the source events plus those in the
    landing folder that have not reached the source yet, so arrival order does not matter. The
    window filters on the age of the request, never on the age of the event.
    """

    def refresh_batch(batch_df: DataFrame, batch_name: str) -> None:
        now = clock()
        tables = reopen_source(target.spark, source)
        recent_requests = get_requests_in_window(
            tables, TimeWindow.trailing(now, window_days)
        )
        affected_ids = batch_df.selectExpr("request_id AS id").distinct()
        with Workspace(target.spark) as workspace:
            materialize = workspace.materialize
            affected_requests = materialize(
                recent_requests.join(affected_ids, "id", "left_semi")
            )

            def extract() -> DataFrame:
                history = materialize(
                    _merge_event_histories(tables, events.received(), affected_requests)
                )
                return build_snapshot(
                    Overlay(tables, status_events=history),
                    affected_requests,
                    materialize,
                )

            if not affected_requests.isEmpty():
                upsert(target, extract, now, batch_name)

    return start_sync_sink(events.stream(), target, settings, refresh_batch)


def _merge_event_histories(
    tables: Tables, landed_events: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return the requests' source and landed events, deduplicated by ID preferring the source."""
    (scope,) = KeyScope.measure(requests, "id")
    source_events = read_partitioned_by_range(
        tables, "status_events", scope.span("request_id")
    )
    versions = union_by_name(
        scope.restrict(events, "request_id").withColumn("at_source", F.lit(at_source))
        for events, at_source in ((source_events, True), (landed_events, False))
    )
    return get_top_row_per_key(versions, "id", "at_source").drop("at_source")


def stream_refresh_requests(
    spark: SparkSession,
    source: Source,
    work_dir: str | None = None,
    clock: datetime = defaults.CLOCK,
    window_days: int = defaults.WINDOW_DAYS,
) -> DataFrame:
    """Replay the event log into a wide target and return the target's event columns."""
    source_tables = open_source(spark, source)
    replay = Replay(spark, work_dir)
    events = replay.inbox("events", source_tables["status_events"], "id")
    # Hide the source events so that each event is visible only after it has been replayed.
    tables = Overlay(
        source_tables, status_events=source_tables["status_events"].where("false")
    )
    target = wide_target(spark, replay.output_dir, view_name=None)
    target.prepare()
    replay.run(
        lambda: start_refresh(
            events, tables, target, replay.settings, window_days, lambda: clock
        )
    )
    return target.live().select(
        KEY,
        F.json_array_length("eventos_detalle").cast("long").alias("event_count"),
        "novedad",
        "ultimo_estado_novedad",
        "fecha_novedad",
        "fecha_fin_cargue",
        "cliente",
    )
