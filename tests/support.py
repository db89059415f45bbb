"""Shared test helpers for locating datasets, building tables and comparing results."""

import io
import math
import os
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from haulview.defaults import CLOCK
from haulview.plain_sql import load_job_statement
from haulview.sources import scratch
from haulview.sources.schemas import (
    FACT_SCHEMAS,
    SCHEMAS,
    UNION_TABLE_SCHEMAS,
    UNION_TABLES,
)

NO_AUTO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_dataset_path(name: str) -> str:
    """Return the path of the named dataset under ``TEST_DATA_DIR``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def ago(**duration: float) -> datetime:
    """Return the default reference time, ``CLOCK``, minus the given duration."""
    return CLOCK - timedelta(**duration)


def frame(
    spark: SparkSession, schema: StructType, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame from dictionaries, filling missing columns with nulls."""
    return spark.createDataFrame(_to_arrow_table(schema, list(rows)), schema)


def write_source_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all source tables as Parquet, leaving unspecified tables empty."""
    assert set(tables) <= set(SCHEMAS)
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in FACT_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    for name, kinds in UNION_TABLES.items():
        rows = [{"kind": kind, **row} for kind in kinds for row in tables.get(kind, [])]
        pq.write_table(
            _to_arrow_table(UNION_TABLE_SCHEMAS[name], rows), folder / f"{name}.parquet"
        )
    return str(folder)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Override Spark session configuration within a ``with`` block."""
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def list_parquet_files(folder: Path) -> set[tuple[Path, int]]:
    """Return the path and modification time of every Parquet file under a folder."""
    return {(path, path.stat().st_mtime_ns) for path in folder.rglob("*.parquet")}


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


@contextmanager
def plans_written() -> Iterator[list[str]]:
    """Capture the physical plan of every scratch table written within a ``with`` block."""
    plans, original_write = [], scratch._write

    def record_plan_and_write(df: DataFrame, *args: str) -> None:
        plans.append(get_physical_plan(df))
        original_write(df, *args)

    with mock.patch.object(scratch, "_write", record_plan_and_write):
        yield plans


def get_final_adaptive_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    return get_physical_plan(df).split("== Initial Plan ==")[0]


def count_rows_per_shuffle_partition(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty partition after the final shuffle."""
    with settings(
        df.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        rows = df.selectExpr("*", "spark_partition_id() AS task").collect()
    return list(Counter(row.task for row in rows).values())


def run_duckdb_query(folder: str, statement: str) -> list[dict]:
    """Run a DuckDB query on a folder's Parquet tables and return the rows as dictionaries."""
    with duckdb.connect() as connection:
        for file in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {file.stem} AS SELECT * FROM '{file}'")
        cursor = connection.execute(statement)
        column_names = [column[0] for column in cursor.description]
        return [dict(zip(column_names, row, strict=True)) for row in cursor.fetchall()]


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dictionaries."""
    return [row.asDict(recursive=True) for row in df.collect()]


def collect_values(df: DataFrame) -> list:
    """Collect the values of a single-column DataFrame."""
    return [value for (value,) in df.collect()]


def collect_rows_by_key(df: DataFrame, key: str) -> dict[object, dict]:
    """Collect rows into a dictionary indexed by the key column, which must be unique."""
    rows = collect_rows(df)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} is repeated"
    return rows_by_key


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows are equal, ignoring order. Only floats are compared with a tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key),
        sorted(expected, key=_row_sort_key),
        strict=True,
    ):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert not mismatches, f"(actual, expected) = {mismatches} in {actual_row}"


def assert_matches_reference_sql(
    spark: SparkSession, job: Callable, folder: str
) -> None:
    """Assert that a job returns the same rows as its reference SQL run in DuckDB."""
    assert_same_rows(
        collect_rows(job(spark, folder)),
        run_duckdb_query(folder, load_job_statement(job)),
    )


def _to_arrow_table(schema: StructType, rows: list[Mapping]) -> pa.Table:
    unknown_columns = {name for row in rows for name in row} - set(schema.names)
    assert not unknown_columns, f"no such columns: {unknown_columns}"
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def _row_sort_key(row: dict) -> str:
    return repr([value for value in row.values() if not isinstance(value, float)])


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected
