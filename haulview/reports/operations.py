"""Operations reports: requests by status, loading delays and trip exceptions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulview.functions.aggregates import total
from haulview.functions.columns import matching_labels
from haulview.functions.times import MINUTE, day_of, elapsed
from haulview.operators.changes import filter_live_rows
from haulview.operators.joins import (
    CatalogLookup,
    Lookup,
    join_rollups,
    enrich,
    keep_columns,
    join_required_lookup,
)
from haulview.plans import rollups
from haulview.plans.statuses import IN_TRANSIT, STATUS
from haulview.sources.tables import Source, open_source


def customer_status_board(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize published requests by customer and status: count, freight and earliest creation."""
    tables = open_source(spark, source)
    requests = enrich(
        filter_live_rows(tables["stored_requests"]),
        Lookup(tables["bookings"], "booking_id", keep_columns("bigcustomer_id")),
        keep_columns(STATUS, "vehicle_id", "freight", "created_at"),
    )
    status_totals = requests.groupBy("bigcustomer_id", STATUS).agg(
        F.count("*").alias("request_count"),
        F.count_if(F.isnull("vehicle_id")).alias("without_vehicle"),
        total("freight").alias("total_freight"),
        F.min("created_at").alias("oldest_created_at"),
    )
    customer_total = F.sum("request_count").over(Window.partitionBy("bigcustomer_id"))
    return enrich(
        status_totals,
        keep_columns("bigcustomer_id", STATUS),
        CatalogLookup(tables["bigcustomers"], "bigcustomer_id", customer_name="name"),
        CatalogLookup(tables["requeststatuses"], STATUS, status_name="name"),
        keep_columns(
            "request_count", "without_vehicle", "total_freight", "oldest_created_at"
        ),
        {"customer_share": F.col("request_count") / customer_total},
    )


def site_loading_punctuality(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how often and by how much loading finishes later than planned, per loading site.

    Requests are pre-aggregated per booking to avoid a many-to-many join between a booking's
    requests and its sites.
    """
    tables = open_source(spark, source)
    milestones = rollups.get_loading_milestones(tables["status_events"])
    delay = elapsed("loading_date", "loaded_at", MINUTE)
    booking_stats = (
        join_rollups(tables["requests"], "id", "request_id", milestones)
        .groupBy("booking_id")
        .agg(
            F.count("*").alias("request_count"),
            F.count(delay).alias("measured"),
            F.count_if(delay > 0).alias("late"),
            F.sum(delay).alias("total_delay"),
            F.max(delay).alias("max_delay"),
        )
    )
    load_addresses = (
        tables["booking_addresses"]
        .where("load_address")
        .select("booking_id", "address_id")
    )
    sites = join_required_lookup(
        load_addresses.distinct(),
        CatalogLookup(tables["addresses"], "address_id", site_name="name"),
    )
    return (
        sites.join(booking_stats, "booking_id")
        .groupBy("address_id", "site_name")
        .agg(
            *(F.sum(c).alias(c) for c in ("request_count", "measured", "late")),
            F.try_divide(F.sum("total_delay"), F.sum("measured")).alias(
                "mean_delay_minutes"
            ),
            F.max("max_delay").alias("max_delay_minutes"),
        )
    )


def trip_exceptions(spark: SparkSession, source: Source) -> DataFrame:
    """List overweight loads, expired documents, missing manifests and payments without delivery."""
    tables = open_source(spark, source)

    def flag_requests(child_df: DataFrame, flag_col: str) -> DataFrame:
        return (
            child_df.select("request_id").distinct().withColumn(flag_col, F.lit(True))
        )

    vehicle_config = CatalogLookup(
        tables["carconfigs"], "carconfig_id", keep_columns("capacity")
    )
    requests = enrich(
        tables["requests"],
        {"request_id": "id"},
        keep_columns("created_at", "load_weight"),
        Lookup(tables["bookings"], "booking_id", vehicle_config),
        Lookup(tables["people"], "driver_id", keep_columns("due_date")),
    )
    joined = join_rollups(
        requests,
        "request_id",
        "request_id",
        flag_requests(
            tables["status_events"].where(F.col(STATUS) == IN_TRANSIT), "departed"
        ),
        flag_requests(
            tables["consecutive_ministries"].dropna(subset="consecutive_manifest"),
            "manifest",
        ),
        flag_requests(
            tables["comply_destinations"].where(rollups.is_confirmed_delivery()),
            "delivery",
        ),
        rollups.select_active_settlements(tables["liquidations"], "was_paid"),
    )
    exception_rules = {
        "overweight": F.col("load_weight") > F.col("capacity"),
        "expired_papers": F.col("due_date") < day_of("created_at"),
        "no_manifest": F.col("departed") & F.isnull("manifest"),
        "paid_undelivered": F.col("was_paid") & F.isnull("delivery"),
    }
    return joined.select(
        "request_id", F.explode(matching_labels(exception_rules)).alias("finding")
    )
