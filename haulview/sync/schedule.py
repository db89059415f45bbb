"""Sequential execution of scheduled sync cycles. Triggering is left to the caller."""

from collections.abc import Callable, Iterable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulview import defaults
from haulview.functions.times import TimeWindow
from haulview.sources.scratch import output_folder
from haulview.sources.tables import Source, open_source
from haulview.sync.cycle import run_cycle
from haulview.sync.layouts import REQUEST_LAYOUT
from haulview.sync.polls import get_poll_snapshot, get_poll_times
from haulview.sync.runs import COUNTS, Run
from haulview.sync.targets import ParquetTarget, Target


def get_due_run_times(target: Target, run_times: Iterable[datetime]) -> list[datetime]:
    """Return the scheduled run times after the target's last successful cycle, oldest first.

    Earlier failed runs are not retried because they would overwrite newer values with stale ones.
    """
    target.prepare()
    last_success = target.run_log.successes().agg(F.max("clock")).first()[0]
    return sorted(
        {
            run_time
            for run_time in run_times
            if last_success is None or run_time > last_success
        }
    )


def run_due_cycles(
    target: Target,
    run_times: Iterable[datetime],
    extract: Callable[[TimeWindow], DataFrame],
    window_days: int,
    stop_on_error: bool = False,
) -> list[Run]:
    """Run one cycle per due run time, sequentially, and return the successful runs.

    All progress is stored in the target, so calling this after a crash resumes where it stopped.
    A failed cycle is recorded in the run log and the next cycle catches up, unless
    ``stop_on_error`` is set, in which case the error is re-raised.
    """
    runs = []
    for run_time in get_due_run_times(target, run_times):
        window = TimeWindow.trailing(run_time, window_days)
        try:
            runs.append(run_cycle(target, partial(extract, window), run_time, window))
        except Exception:
            if stop_on_error:
                raise
    return runs


def sync_polls(
    polls: DataFrame,
    target: Target,
    window_days: int = defaults.WINDOW_DAYS,
    stop_on_error: bool = False,
) -> list[Run]:
    """Run one sync cycle for each archived poll newer than the target's last successful cycle."""

    def extract(window: TimeWindow) -> DataFrame:
        return window.filter(get_poll_snapshot(polls, window.end), "created_at")

    return run_due_cycles(
        target, get_poll_times(polls), extract, window_days, stop_on_error
    )


def scheduled_sync(
    spark: SparkSession,
    source: Source,
    target_dir: str | None = None,
    window_days: int = defaults.WINDOW_DAYS,
) -> DataFrame:
    """Sync the polls in order and return each cycle's logged read, write and live row counts."""
    target = ParquetTarget(
        spark, output_folder(spark, target_dir, "target"), REQUEST_LAYOUT
    )
    sync_polls(open_source(spark, source)["request_polls"], target, window_days)
    successful_runs = target.run_log.successes()
    return successful_runs.select(
        F.col("clock").alias("polled_at"), *COUNTS, "live_rows"
    )
