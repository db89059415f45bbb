"""Read-only access to the source tables by name."""

import os
from dataclasses import dataclass
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from haulview.functions.times import TimeWindow
from haulview.operators.projection import conform_schema
from haulview.sources.files import Folder
from haulview.sources.schemas import SCHEMAS, UNION_TABLE_SCHEMAS, UNION_TABLES

_UNION_TABLE_BY_KIND = {
    kind: table for table, kinds in UNION_TABLES.items() for kind in kinds
}


class Tables(Protocol):
    """Source tables by name: a ``ParquetTables``, a ``JdbcTables`` or a plain dictionary."""

    def __getitem__(self, name: str) -> DataFrame: ...


Source = str | os.PathLike | Tables


@dataclass(frozen=True)
class ColumnRange:
    """Lower and upper bounds on ``column``. None leaves that side unbounded."""

    column: str
    low: int | datetime | None
    high: int | datetime | None


class Overlay:
    """A source that overrides some tables of another source."""

    def __init__(self, tables: Tables, **overrides: DataFrame):
        self._tables = tables
        self._replaced = overrides

    def __getitem__(self, name: str) -> DataFrame:
        return self._holder(name)[name]

    def around(self, name: str, bounds: ColumnRange) -> DataFrame:
        """See ``read_partitioned_by_range``."""
        return read_partitioned_by_range(self._holder(name), name, bounds)

    def _holder(self, name: str) -> Tables:
        return self._replaced if name in self._replaced else self._tables


class ParquetTables:
    """A source directory with one ``<name>.parquet`` per table.

    Dimensions are unioned into ``registry.parquet`` and ``lookups.parquet``, where the ``kind``
    column identifies each row's table.
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        self._spark = spark
        self._folder = source_dir.rstrip("/")
        self._files: dict[str, DataFrame] = {}
        self._tables: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            # Passing the schema to the reader would fill a missing column with nulls. Conforming
            # to it after the read raises an error instead.
            schema = (SCHEMAS | UNION_TABLE_SCHEMAS)[name]
            self._tables[name] = conform_schema(self._stored_rows(name), schema)
        return self._tables[name]

    def reopened(self) -> "ParquetTables":
        """See ``reopen_source``."""
        return ParquetTables(self._spark, self._folder)

    def sql_name(self, file_stem: str) -> str:
        """Return the Spark SQL identifier for one of the directory's Parquet tables."""
        return Folder(self._spark, f"{self._folder}/{file_stem}.parquet").parquet_name

    def _stored_rows(self, name: str) -> DataFrame:
        file_stem = _UNION_TABLE_BY_KIND.get(name, name)
        if file_stem not in self._files:
            self._files[file_stem] = self._spark.read.parquet(
                f"{self._folder}/{file_stem}.parquet"
            )
        df = self._files[file_stem]
        return df if file_stem == name else df.where(f"kind = '{name}'")


def open_source(spark: SparkSession, source: Source) -> Tables:
    """Open a Parquet directory, or return ``source`` unchanged if it is already a set of tables."""
    if isinstance(source, str | os.PathLike):
        return ParquetTables(spark, os.fspath(source))
    return source


def reopen_source(spark: SparkSession, source: Source) -> Tables:
    """Reopen a source to refresh its cached file listings and lookup tables."""
    return (
        source.reopened() if hasattr(source, "reopened") else open_source(spark, source)
    )


def read_partitioned_by_range(
    tables: Tables, name: str, bounds: ColumnRange
) -> DataFrame:
    """Read a whole table, partitioned so that the rows within ``bounds`` are spread across tasks.

    File sources are split by size regardless of the range. JDBC sources need explicit bounds.
    """
    return tables.around(name, bounds) if hasattr(tables, "around") else tables[name]


def get_requests_in_window(tables: Tables, window: TimeWindow) -> DataFrame:
    """Return the requests created within ``window``."""
    requests = read_partitioned_by_range(
        tables, "requests", ColumnRange("created_at", window.start, window.end)
    )
    return window.filter(requests, "created_at")


def source_column(tables: Tables, name: str) -> DataFrame:
    """Select a single column by its qualified name, ``<table>.<column>``."""
    table, column = name.split(".")
    return tables[table].select(column)
