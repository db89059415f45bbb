"""Intermediate tables in the shared folder named by ``spark.checkpoint.dir``.

Lineage is cut by writing Parquet there. Unlike cached blocks, such a table survives the loss of
any executor, and later steps read only the columns they need from it.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from haulview.session import session_settings
from haulview.sources.files import ManagedFolder

# Writes a DataFrame and reads it back: ``materialize`` or ``Workspace.materialize``.
Store = Callable[[DataFrame], DataFrame]

# Upstream shuffle files are no longer needed once the output is written. Without this setting
# they would fill the executors' disks until the next garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Zstandard compresses long strings better. Sort-based aggregation streams over pre-sorted groups,
# which avoids re-sorting the aggregated strings.
_WIDE_ROW_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.execution.replaceHashWithSortAgg": "true",
}


def scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a path in the warehouse if it is shared."""
    if root := _checkpoint_folder(spark):
        return root
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse.startswith("file:") and not spark.sparkContext.master.startswith(
        "local"
    ):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"{warehouse.rstrip('/')}/haulview-scratch"


def output_folder(spark: SparkSession, path: str | None, label: str) -> str:
    """Return ``path`` if given, otherwise a path in a new scratch directory.

    If no checkpoint directory is configured, the new directory is removed on application exit.
    """
    if path:
        return str(path)
    folder = ManagedFolder(spark, scratch_root(spark), label)
    if not _checkpoint_folder(spark):
        folder.remove_at_exit()
    return folder.child("output")


def write_table(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write ``rows`` as Parquet and read them back. ``path`` must not already exist."""
    _write(rows, path, *partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a scratch table that is removed on application exit."""
    folder = ManagedFolder(rows.sparkSession, scratch_root(rows.sparkSession), "table")
    folder.remove_at_exit()
    return write_table(rows, folder.child("rows"))


class Workspace:
    """A context manager for intermediate tables, which are removed on exit."""

    def __init__(self, spark: SparkSession):
        self._folder = ManagedFolder(spark, scratch_root(spark), "work")
        self._numbers = itertools.count()

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()

    def new_path(self) -> str:
        """Return an unused path that is cleaned up with the workspace."""
        return self._folder.child(f"table-{next(self._numbers)}")

    def materialize(self, rows: DataFrame, *partition_by: str) -> DataFrame:
        """Materialize ``rows``. The result is only valid inside the ``with`` block.

        The result uses the workspace's session even if ``rows`` is a streaming micro-batch, whose
        own session may have AQE disabled.
        """
        path = self.new_path()
        _write(rows, path, *partition_by)
        return self._folder.spark.read.schema(rows.schema).parquet(path)

    def materialize_wide(self, rows: DataFrame, *partition_by: str) -> DataFrame:
        """Materialize ``rows`` with settings tuned for many columns and long strings."""
        with session_settings(rows.sparkSession, _WIDE_ROW_SETTINGS):
            return self.materialize(rows, *partition_by)


def _checkpoint_folder(spark: SparkSession) -> str | None:
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )


def _write(rows: DataFrame, path: str, *partition_by: str) -> None:
    with session_settings(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.partitionBy(*partition_by).parquet(path)
