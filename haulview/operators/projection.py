"""Selecting, renaming and casting columns."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from haulview.functions.columns import ColumnOrName, quoted


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, reorder and cast columns by name to match ``schema``. Fails on a missing column."""
    return df.selectExpr(*map(quoted, schema.names)).to(schema)


def project_columns(df: DataFrame, columns: Mapping[str, ColumnOrName]) -> DataFrame:
    """Select columns from a mapping of output name to source column name or expression.

    Plain renames reach the JVM as one list of names, which keeps wide plans quick to build.
    """
    computed = {
        f"_{name}_value": c for name, c in columns.items() if not isinstance(c, str)
    }
    source_names = {
        name: c if isinstance(c, str) else f"_{name}_value"
        for name, c in columns.items()
    }
    if computed:
        df = df.withColumns(computed)
    return df.selectExpr(
        *(f"{quoted(old)} AS {quoted(new)}" for new, old in source_names.items())
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
