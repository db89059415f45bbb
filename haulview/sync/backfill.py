"""Backfill of historical requests into the wide target, one time slice at a time."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulview import defaults
from haulview.functions.times import (
    TimeWindow,
    timestamp_ntz_literal,
    elapsed_whole_units,
)
from haulview.operators.changes import (
    DELETED_AT,
    filter_created_in_window,
    with_row_hash,
)
from haulview.plans.schema import CREATED_AT, KEY
from haulview.plans.snapshot import request_snapshot
from haulview.sources.scratch import Workspace, output_folder
from haulview.sources.tables import Source, open_source
from haulview.sync.cycle import Prepared, run_cycle
from haulview.sync.runs import Run
from haulview.sync.targets import Target
from haulview.sync.wide import wide_target

SLICE_LENGTH = timedelta(days=7)


def backfill(
    source: Source,
    target: Target,
    time_range: TimeWindow,
    slice_length: timedelta,
    clock: datetime,
    slices_per_extract: int = 8,
    redo: bool = False,
) -> list[Run]:
    """Sync the slices of ``time_range`` that have no successful run in the target's run log.

    Each slice runs as a separate cycle, so an interrupted backfill resumes at the first pending
    slice and no slice can tombstone another's rows. Requests are loaded with their current values,
    not point-in-time values. With ``redo``, completed slices are resynced to pick up later changes.

    Child tables cannot be pruned by their parents' dates, so extracting each slice separately could
    scan them once per slice. Consecutive slices therefore share one extraction.
    """
    tables = open_source(target.spark, source)
    slices = (
        time_range.slices(slice_length)
        if redo
        else get_pending_slices(target, time_range, slice_length)
    )
    runs = []
    for group in _group_consecutive_slices(slices, slices_per_extract):
        group_window = TimeWindow(group[0].start, group[-1].end)
        with Workspace(target.spark) as workspace:
            snapshot = request_snapshot(
                target.spark, tables, group_window, workspace.materialize
            )
            hashed = with_row_hash(snapshot, target.layout)
            with_slice = hashed.withColumn(
                "slice", _slice_number(group_window, slice_length)
            )
            materialized = workspace.materialize_wide(with_slice, "slice")
            for slice_number, window in enumerate(group):
                extract = Prepared(materialized.where(F.col("slice") == slice_number))
                runs.append(run_cycle(target, extract, clock, window))
    return runs


def get_pending_slices(
    target: Target, time_range: TimeWindow, slice_length: timedelta
) -> list[TimeWindow]:
    """Return the slices of ``time_range`` with no successful run on the target, oldest first."""
    target.prepare()
    successful_runs = time_range.filter(target.run_log.successes(), "window_start")
    is_aligned = F.col("window_start") == _slice_start(
        time_range, slice_length, "window_start"
    )
    bounds = (
        successful_runs.where(is_aligned)
        .select("window_start", "window_end")
        .distinct()
    )
    completed_slices = {TimeWindow(*row) for row in bounds.collect()}
    return [
        window
        for window in time_range.slices(slice_length)
        if window not in completed_slices
    ]


def backfill_history(
    spark: SparkSession,
    source: Source,
    target_dir: str | None = None,
    start: datetime = defaults.HISTORY_START,
    end: datetime = defaults.CLOCK,
    slice_length: timedelta = SLICE_LENGTH,
    clock: datetime = defaults.CLOCK,
    view_name: str | None = None,
) -> DataFrame:
    """Backfill the requests created in ``[start, end)`` and return them with their slice start."""
    time_range = TimeWindow(start, end)
    target = wide_target(spark, output_folder(spark, target_dir, "target"), view_name)
    backfill(source, target, time_range, slice_length, clock)
    return filter_created_in_window(target.read(), target.layout, time_range).select(
        KEY,
        _slice_start(time_range, slice_length).alias("slice_start"),
        CREATED_AT,
        "estado_solicitud",
        "cliente",
        "novedad",
        "cumplidos_total",
        DELETED_AT,
    )


def _slice_number(
    time_range: TimeWindow, slice_length: timedelta, time_col: str = CREATED_AT
) -> Column:
    return elapsed_whole_units(
        timestamp_ntz_literal(time_range.start), time_col, slice_length
    )


def _slice_start(
    time_range: TimeWindow, slice_length: timedelta, time_col: str = CREATED_AT
) -> Column:
    return timestamp_ntz_literal(time_range.start) + F.lit(
        slice_length
    ) * _slice_number(time_range, slice_length, time_col)


def _group_consecutive_slices(
    slices: list[TimeWindow], max_size: int
) -> list[list[TimeWindow]]:
    """Group consecutive slices, up to ``max_size`` per group. A gap starts a new group."""
    groups: list[list[TimeWindow]] = []
    for window in slices:
        if groups and len(groups[-1]) < max_size and groups[-1][-1].end == window.start:
            groups[-1].append(window)
        else:
            groups.append([window])
    return groups
