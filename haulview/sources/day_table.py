"""A Parquet table partitioned by day and updated by overwriting whole partitions.

The directory contains ``rows/``, a standard partitioned Parquet table that any engine can read,
and ``staged/``. Spark cannot write multiple partitions atomically, so new data is staged first.
An interrupted write can then be recovered from the staged copy without data loss.

Only one writer is supported at a time. A reader that runs during an overwrite may see a mix of
old and new partitions.
"""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Callable, Collection, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from haulview.functions.columns import quoted
from haulview.functions.times import day_of
from haulview.operators.projection import conform_schema
from haulview.session import session_settings
from haulview.sources.files import Folder, ManagedFolder
from haulview.sources.schemas import DATE, table_schema

log = logging.getLogger(__name__)

Day = date | None
OnApplied = Callable[[dict], object] | None

# A staged batch contains the data and a marker file: ready (fully staged) or applied.
_STAGED_ROWS_DIR = "rows"
_READY_MARKER = "ready.json"
_APPLIED_MARKER = "applied"

# Without a shuffle, each task writes one file per day. Skipping the shuffle only pays off when
# there are few days and each file gets enough values (rows times columns).
MAX_DAYS_IN_PLACE = 10
MIN_VALUES_PER_FILE = 200_000

# Approximate number of values that one task can sort in memory.
MAX_VALUES_PER_TASK = 12_000_000


class DayPartitionedTable:
    """A table partitioned by the date of ``time_column``. Null timestamps get their own partition.

    Within a partition, rows are sorted by ``sort_by`` so that Parquet statistics can skip row
    groups, and the ``point_lookups`` columns get Bloom filters.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        time_column: str,
        day_column: str = "day",
        sort_by: Sequence[str] = (),
        point_lookups: Sequence[str] = (),
    ):
        self.spark = spark
        self.schema = schema
        self.time_column = time_column
        self.day_column = day_column
        self._sort_by = sort_by
        self._point_lookups = point_lookups
        self._rows = Folder(spark, f"{path}/rows")
        self._staged = Folder(spark, f"{path}/staged")
        self._own_batches: dict[str, ManagedFolder] = {}

    @property
    def sql_name(self) -> str:
        """The Spark SQL identifier for the table's files."""
        return self._rows.parquet_name

    def create(self) -> None:
        """Create the table if it does not exist."""
        self._rows.create()

    def read(self) -> DataFrame:
        """Read the current table contents, including the partition column."""
        read_schema = table_schema(self.schema, **{self.day_column: DATE})
        return self.spark.read.schema(read_schema).parquet(self._rows.path)

    def is_on(self, days: Collection[Day]) -> Column:
        """Build a predicate matching ``days`` that Spark can use for partition pruning."""
        partition_column = quoted(self.day_column)
        dates = ", ".join(["NULL", *(_date_literal(d) for d in days if d is not None)])
        return F.expr(
            f"{partition_column} IN ({dates}) OR ({partition_column} IS NULL AND {None in days})"
        )

    def has_rows(self) -> bool:
        """Return whether the table has any partitions."""
        return any(map(self._is_partition, self._rows.names()))

    def has_any(self, days: Collection[Day]) -> bool:
        """Return whether a partition exists for any of ``days``."""
        partition_values = (day or "__HIVE_DEFAULT_PARTITION__" for day in days)
        return any(
            self._rows.has(f"{self.day_column}={value}") for value in partition_values
        )

    def load(self, df: DataFrame) -> None:
        """Create the table from ``df``. Fails if the table already exists."""
        self._write(df, "errorifexists", self._rows.path)

    def tasks_in_place(self, row_count: int, days: Collection[Day]) -> int | None:
        """Return the task count for a shuffle-free write, or None to avoid many small files."""
        value_count = row_count * len(self.schema)
        cores = self.spark.sparkContext.defaultParallelism
        if (
            len(days) > MAX_DAYS_IN_PLACE
            or value_count < cores * len(days) * MIN_VALUES_PER_FILE
        ):
            return None
        return max(cores, math.ceil(value_count / MAX_VALUES_PER_TASK))

    def add_days(
        self,
        df: DataFrame,
        metadata: dict | None = None,
        on_applied: OnApplied = None,
        num_tasks: int | None = None,
    ) -> None:
        """Add new day partitions by staging them in their final layout, then moving them in.

        ``on_applied`` is called with ``metadata`` once all partitions are in place. If
        ``num_tasks`` is set, the input files of ``df`` are read by roughly that many tasks or more
        and written without a shuffle.
        """
        write_fn = partial(self._write, df, "errorifexists", gather=not num_tasks)
        scan_settings = (
            {"spark.sql.files.minPartitionNum": num_tasks} if num_tasks else {}
        )
        with session_settings(df.sparkSession, scan_settings):
            batch_name = self._stage(write_fn, add=True, note=metadata)
        self._finish(batch_name, on_applied)

    def replace_days(
        self,
        df: DataFrame,
        vacated: Collection[Day] = (),
        metadata: dict | None = None,
        on_applied: OnApplied = None,
    ) -> None:
        """Overwrite only the day partitions present in ``df``, using a staged copy.

        ``df`` may read from this table. Any ``vacated`` days that receive no rows are truncated.
        ``on_applied`` is called with ``metadata`` once all partitions are in place.
        """
        vacated_days = [day and day.isoformat() for day in vacated]
        write_fn = conform_schema(df, self.schema).write.parquet
        self._finish(
            self._stage(write_fn, vacated=vacated_days, note=metadata), on_applied
        )

    def recover(self, on_applied: OnApplied = None) -> None:
        """Complete any interrupted write and pass its metadata to ``on_applied``.

        Call this before a read-modify-write. Batches staged by this instance are removed. Batches
        left by an earlier process are only logged, since this instance does not own them.
        """
        for batch_name in self._staged.names():
            self._finish(batch_name, on_applied)

    def overwrite_days(self, df: DataFrame) -> None:
        """Overwrite the day partitions present in ``df``, with no staged copy to recover from."""
        self._write(df, "overwrite", self._rows.path)

    def move_day(self, staging_dir: Folder, partition: str) -> None:
        """Move a staged partition into the table, resuming an interrupted move if needed."""
        if not self._rows.has(partition):
            staging_dir.move(partition, self._rows.child(partition))
            return
        for file in Folder(self.spark, staging_dir.child(partition)).names():
            if not self._rows.has(f"{partition}/{file}"):
                staging_dir.move(
                    f"{partition}/{file}", self._rows.child(f"{partition}/{file}")
                )

    def _stage(self, write_fn: Callable[[str], None], **manifest: object) -> str:
        """Stage a new batch with ``write_fn``, mark it ready and return its name."""
        batch = ManagedFolder(self.spark, self._staged.path, "batch")
        try:
            write_fn(batch.child(_STAGED_ROWS_DIR))
        except Exception:
            batch.remove()
            raise
        self._own_batches[batch.name] = batch
        batch.write_text(
            _READY_MARKER, json.dumps({"rows": _STAGED_ROWS_DIR, **manifest})
        )
        return batch.name

    def _finish(self, batch_name: str, on_applied: OnApplied) -> None:
        batch = Folder(self.spark, self._staged.child(batch_name))
        if batch.has(_READY_MARKER) and not batch.has(_APPLIED_MARKER):
            manifest = json.loads(batch.read_text(_READY_MARKER))
            self._apply(Folder(self.spark, batch.child(manifest["rows"])), manifest)
            if on_applied and manifest["note"]:
                on_applied(manifest["note"])
            # Rename the ready marker so that even a partially deleted batch cannot be reapplied.
            batch.move(_READY_MARKER, batch.child(_APPLIED_MARKER))
        if batch_name in self._own_batches:
            self._own_batches[batch_name].remove()
            del self._own_batches[batch_name]
        else:
            log.warning(
                "%s was left by an earlier job and can now be removed", batch.path
            )

    def _apply(self, staging_dir: Folder, manifest: dict) -> None:
        if manifest.get("add"):
            self.create()
            for partition in filter(self._is_partition, staging_dir.names()):
                self.move_day(staging_dir, partition)
            return
        staged_df = self.spark.read.schema(self.schema).parquet(staging_dir.path)
        self.overwrite_days(staged_df)
        if vacated_days := {
            day and date.fromisoformat(day) for day in manifest["vacated"]
        }:
            written_days = (
                staged_df.select(day_of(self.time_column)).distinct().collect()
            )
            for day in vacated_days - {day for (day,) in written_days}:
                self._empty_day(day)

    def _is_partition(self, name: str) -> bool:
        return name.startswith(f"{self.day_column}=")

    def _empty_day(self, day: Day) -> None:
        # Dynamic partition overwrite only affects partitions that receive rows.
        if self.has_any([day]):
            partition_spec = f"{quoted(self.day_column)} = {_date_literal(day)}"
            self.spark.sql(
                f"INSERT OVERWRITE {{table}} PARTITION ({partition_spec}) SELECT * FROM {{nothing}}",
                table=self.read(),
                nothing=self.spark.createDataFrame([], self.schema).limit(0),
            )

    def _write(self, df: DataFrame, mode: str, path: str, gather: bool = True) -> None:
        df = conform_schema(df, self.schema)
        df = df.withColumn(self.day_column, day_of(self.time_column))
        if gather:
            # Rebalancing co-locates each day's rows and splits skewed days across tasks and files.
            df = df.hint("rebalance", self.day_column)
        sorted_df = df.sortWithinPartitions(self.day_column, *self._sort_by)
        options = {
            f"parquet.bloom.filter.enabled#{name}": "true"
            for name in self._point_lookups
        }
        options["parquet.bloom.filter.adaptive.enabled"] = "true"
        options["compression"] = "zstd"
        writer = sorted_df.write.options(partitionOverwriteMode="dynamic", **options)
        writer.mode(mode).partitionBy(self.day_column).parquet(path)


def _date_literal(day: Day) -> str:
    return "NULL" if day is None else f"DATE '{day.isoformat()}'"
