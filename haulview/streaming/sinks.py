"""Idempotent sinks for streaming micro-batches."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from haulview.functions.times import day_of
from haulview.operators.projection import union_by_name
from haulview.sources.day_table import Day, DayPartitionedTable
from haulview.sources.files import Folder
from haulview.sources.scratch import Workspace
from haulview.streaming.queries import StreamSettings
from haulview.sync.targets import Target


def start_sync_sink(
    stream_df: DataFrame,
    target: Target,
    settings: StreamSettings,
    sync_batch: Callable[[DataFrame, str], object],
) -> StreamingQuery:
    """Call ``sync_batch`` with each micro-batch and its name, skipping one that already succeeded.

    Spark only reprocesses a batch right after a restart, so only the first batch is checked
    against the run log.
    """
    checkpoint, is_first_batch = Folder(target.spark, settings.checkpoint_dir), True

    def sync_once(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal is_first_batch
        batch_name = f"{json.loads(checkpoint.read_text('metadata'))['id']}/{batch_id}"
        if is_first_batch:
            is_first_batch = False
            target.prepare()
            if (
                not target.run_log.successes()
                .where(F.col("batch") == batch_name)
                .isEmpty()
            ):
                return
        sync_batch(batch_df, batch_name)

    return settings.start(target.spark, stream_df.writeStream.foreachBatch(sync_once))


def upsert_rows(
    table: DayPartitionedTable,
    updates: DataFrame,
    keys: Sequence[str],
    keep: Column | None = None,
) -> None:
    """Upsert ``updates`` by ``keys``, rewriting only the affected day partitions.

    An update that fails the ``keep`` predicate deletes the row with its key. Key matching is
    null-safe. Updates hold full values rather than increments, so the write is idempotent.
    """
    table.create()
    table.recover()
    with Workspace(table.spark) as workspace:
        updates = workspace.materialize(updates)
        upserts = updates if keep is None else updates.where(keep)
        updated_keys = updates.select(F.struct(*keys).alias("_key"))
        existing = table.read().withColumn("_key", F.struct(*keys))
        if table.time_column in keys:
            # A key cannot move between partitions, so prune the read to the days in the updates.
            existing = existing.where(
                table.is_on(_collect_partition_days(table, updates))
            )

        outdated = existing.join(updated_keys, "_key", "left_semi")
        days = _collect_partition_days(table, outdated, upserts)
        if table.has_any(days):
            unchanged = existing.where(table.is_on(days)).join(
                updated_keys, "_key", "left_anti"
            )
            table.replace_days(union_by_name([unchanged, upserts]), vacated=days)
        elif days:
            table.add_days(upserts)


def _collect_partition_days(table: DayPartitionedTable, *dfs: DataFrame) -> set[Day]:
    days = union_by_name(df.select(day_of(table.time_column)) for df in dfs)
    return {day for (day,) in days.distinct().collect()}
