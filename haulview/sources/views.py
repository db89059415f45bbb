"""Persistent views, visible to every session that shares the Spark catalog."""

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from haulview.functions.columns import quoted

# Replacing a view drops it first, so two threads must not do it concurrently.
_PUBLISH_LOCK = threading.Lock()


def publish_view(
    spark: SparkSession, name: str, schema: StructType, table: str | None, where: str
) -> DataFrame:
    """Create or replace the view ``[database.]name`` over ``table``, filtered by ``where``.

    Columns are selected and cast to match ``schema``. If ``table`` is None, the view is empty;
    this is needed because Spark cannot query a directory that has no files yet.
    """
    types = {quoted(field.name): field.dataType.simpleString() for field in schema}
    select_list = ", ".join(
        f"CAST({c if table else 'NULL'} AS {types[c]}) AS {c}" for c in types
    )
    source_clause = f"FROM {table} WHERE {where}" if table else "WHERE false"
    view = ".".join(map(quoted, name.split(".")))
    with _PUBLISH_LOCK:
        spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS SELECT {select_list} {source_clause}"
        )
        return spark.table(view)
