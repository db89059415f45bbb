"""Views and lookups for downstream consumers of a target."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulview.functions.columns import classify
from haulview.operators.changes import DELETED_AT, is_live, filter_live_rows
from haulview.operators.joins import lookup_keys
from haulview.sources.tables import ParquetTables, Source, open_source
from haulview.sources.views import publish_view


def current_view(
    spark: SparkSession, source: Source, view_name: str = "current_requests"
) -> DataFrame:
    """Publish and return a SQL view of the stored requests, excluding tombstones.

    A Parquet folder source gets a persistent catalog view. Other sources are session-scoped, so
    they get a temporary view.
    """
    tables = open_source(spark, source)
    live_requests = filter_live_rows(tables["stored_requests"]).drop(DELETED_AT)
    if isinstance(tables, ParquetTables):
        spark.catalog.dropTempView(view_name)
        table_name = tables.sql_name("stored_requests")
        return publish_view(
            spark,
            view_name,
            live_requests.schema,
            table_name,
            where=f"{DELETED_AT} IS NULL",
        )
    live_requests.createOrReplaceTempView(view_name)
    return spark.table(view_name)


def get_publication_states(target_df: DataFrame, ids: DataFrame) -> DataFrame:
    """Return each distinct ``id`` with its target row and ``state``: live, deleted or missing."""
    state = classify({"missing": ~F.col("found"), "live": is_live()}, default="deleted")
    return lookup_keys(target_df, ids, "id").withColumn("state", state).drop("found")


def lookup_published_requests(spark: SparkSession, source: Source) -> DataFrame:
    """Look up the target row and publication state of each request with an annulled settlement."""
    tables = open_source(spark, source)
    annulled = tables["liquidations"].where(F.isnotnull("date_annulled"))
    states = get_publication_states(
        tables["stored_requests"], annulled.selectExpr("request_id AS id")
    )
    return states.select(
        "id", "state", "created_at", "requeststatus_id", "freight", "synced_at"
    )
