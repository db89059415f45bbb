"""Main sync job that keeps the wide requests table up to date."""

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulview import defaults
from haulview.functions.times import TimeWindow, timestamp_ntz_literal
from haulview.operators.changes import DELETED_AT, ROW_HASH, UNTOUCHED
from haulview.operators.constraints import check_constraints
from haulview.plans.schema import CREATED_AT, KEY
from haulview.plans.snapshot import request_snapshot
from haulview.sources.scratch import Workspace, output_folder
from haulview.sources.tables import Overlay, Source, Tables, open_source
from haulview.sync.cycle import run_cycle
from haulview.sync.layouts import WIDE_LAYOUT
from haulview.sync.polls import get_poll_snapshot
from haulview.sync.runs import Run
from haulview.sync.targets import ParquetTarget, Target

LIVE_VIEW = "live_requests"

_METADATA_COLUMNS = (
    WIDE_LAYOUT.synced_at,
    DELETED_AT,
    WIDE_LAYOUT.surrogate_id,
    ROW_HASH,
)


@dataclass(frozen=True)
class SyncSettings:
    """Settings for one sync cycle. Fails fast on missing values, before any data is read."""

    source: Source
    target_dir: str
    clock: datetime
    window_days: int
    view_name: str = LIVE_VIEW

    def __post_init__(self) -> None:
        if missing := [
            name for name, value in vars(self).items() if value in (None, "")
        ]:
            raise ValueError(f"missing settings: {', '.join(missing)}")


def wide_target(
    spark: SparkSession, target_dir: str, view_name: str | None = LIVE_VIEW
) -> ParquetTarget:
    """Return the 123-column Parquet target, with persistent views over its non-deleted rows."""
    return ParquetTarget(spark, target_dir, WIDE_LAYOUT, view_name)


def sync_wide_rows(
    source: Source,
    target: Target,
    clock: datetime,
    window_days: int,
    outcomes_dir: str | None = None,
) -> Run:
    """Run one sync cycle of the trailing window's wide request rows into any target type."""
    window = TimeWindow.trailing(clock, window_days)
    with Workspace(target.spark) as workspace:
        extract = partial(
            request_snapshot, target.spark, source, window, workspace.materialize
        )
        return run_cycle(target, extract, clock, window, outcomes_dir)


def sync_requests(
    spark: SparkSession, settings: SyncSettings, outcomes_dir: str | None = None
) -> Run:
    """Run one sync cycle into the wide Parquet target, creating it if it does not exist."""
    target = wide_target(spark, settings.target_dir, settings.view_name)
    return sync_wide_rows(
        settings.source, target, settings.clock, settings.window_days, outcomes_dir
    )


def initial_sync(
    spark: SparkSession,
    source: Source,
    target_dir: str | None = None,
    clock: datetime = defaults.CLOCK,
    window_days: int = defaults.WINDOW_DAYS,
) -> DataFrame:
    """Create the target and view, load the current window, and return the view's main columns."""
    target_dir = output_folder(spark, target_dir, "target")
    sync_requests(spark, SyncSettings(source, target_dir, clock, window_days))
    main_cols = [
        "estado_solicitud",
        "cliente",
        "placa_vehiculo",
        "manifiesto",
        "cumplidos_total",
    ]
    return spark.table(LIVE_VIEW).select(
        KEY, CREATED_AT, *main_cols, *_METADATA_COLUMNS
    )


def sync_cycle(
    spark: SparkSession,
    source: Source,
    target_dir: str | None = None,
    clock: datetime = defaults.CLOCK,
    window_days: int = defaults.WINDOW_DAYS,
    view_name: str = "caught_up_requests",
) -> DataFrame:
    """Build the target as of the latest archived poll, then sync it with the current source.

    Returns every target row with its outcome from the second sync, which shows all source
    changes since that poll.
    """
    tables = open_source(spark, source)
    target_dir = output_folder(spark, target_dir, "target")
    outcomes_dir = output_folder(spark, None, "outcomes")

    if polled_at := tables["request_polls"].agg(F.max("polled_at")).first()[0]:
        snapshot = get_source_as_of_poll(tables, polled_at)
        sync_requests(
            spark, SyncSettings(snapshot, target_dir, polled_at, window_days, view_name)
        )
    settings = SyncSettings(tables, target_dir, clock, window_days, view_name)
    sync_requests(spark, settings, outcomes_dir)

    outcomes_df = spark.read.parquet(outcomes_dir).select(KEY, "outcome")
    result_df = wide_target(spark, target_dir).read().join(outcomes_df, KEY, "left")
    return result_df.fillna(UNTOUCHED, "outcome").select(
        KEY, "outcome", CREATED_AT, "flete", *_METADATA_COLUMNS
    )


def get_source_as_of_poll(tables: Tables, polled_at: datetime) -> Tables:
    """Return the source as of an archived poll: its requests and all earlier status events."""
    events = tables["status_events"].where(
        F.col("created_at") < timestamp_ntz_literal(polled_at)
    )
    requests = get_poll_snapshot(tables["request_polls"], polled_at)
    return Overlay(tables, requests=requests, status_events=events)


def check_snapshot(
    spark: SparkSession, source: Source, window: TimeWindow = defaults.WINDOW
) -> DataFrame:
    """Count the window's wide rows that violate each target constraint. Writes nothing."""
    return check_constraints(
        request_snapshot(spark, source, window), WIDE_LAYOUT.constraints
    )
