"""Audits of source table relationships: join fan-out, row loss and key skew."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulview import defaults
from haulview.functions.aggregates import conditional_counts, total
from haulview.functions.times import TimeWindow
from haulview.operators.joins import join_rollups
from haulview.operators.profiling import (
    profile_fan_out,
    estimate_frequent_values,
    profile_join_loss,
    union_with_labels,
    profile_value_overlaps,
)
from haulview.operators.projection import union_by_name
from haulview.operators.scoping import KeyScope
from haulview.plans.statuses import OLD_STATUS
from haulview.sources.schemas import REQUEST_CHILDREN, UNION_TABLES
from haulview.sources.tables import (
    Source,
    open_source,
    get_requests_in_window,
    source_column,
)

# Foreign key columns, mapped to the tables they reference.
FOREIGN_KEYS = {
    "requests.booking_id": "bookings",
    "requests.requeststatus_id": "requeststatuses",
    "requests.driver_id": "people",
    "requests.vehicle_id": "vehicles",
    "requests.trailer_id": "trailers",
    "requests.loadgenerator_id": "loadgenerators",
    "requests.transport_company_id": "transport_companies",
    "bookings.bigcustomer_id": "bigcustomers",
    "bookings.business_id": "businesses",
    "bookings.businessroute_id": "businessroutes",
    "bookings.paga_id": "loadgenerators",
    "status_events.request_id": "requests",
    "status_events.requeststatatusold_id": "requeststatuses",
    "status_events.requeststatus_id": "requeststatuses",
    "booking_addresses.address_id": "addresses",
}

# Grouping and join keys where a single id could cause data skew.
SKEW_PRONE_KEYS = (
    "status_events.request_id",
    "comply_destinations.request_id",
    "requests.vehicle_id",
    "requests.loadgenerator_id",
    "bookings.business_id",
)


def fanout_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile child rows per parent in each one-to-many relationship to detect join fan-out."""
    tables = open_source(spark, source)
    booking_addresses = tables["booking_addresses"]
    request_children = {
        name: tables[name].select("request_id") for name in REQUEST_CHILDREN
    }
    booking_children = {
        "requests": tables["requests"].select("booking_id"),
        "booking_addresses": booking_addresses.select("booking_id"),
        "load_sites": booking_addresses.where("load_address").select("booking_id"),
        "unload_sites": booking_addresses.where("unload_address").select("booking_id"),
    }
    return union_by_name(
        [
            profile_fan_out(tables["requests"].select("id"), request_children),
            profile_fan_out(tables["bookings"].select("id"), booking_children),
        ]
    )


def join_loss_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count rows an inner join would drop per foreign key, split into null and unmatched ids."""
    tables = open_source(spark, source)
    return profile_join_loss(
        {
            foreign_key: (
                source_column(tables, foreign_key),
                tables[parent].select("id"),
            )
            for foreign_key, parent in FOREIGN_KEYS.items()
        }
    )


def foreign_key_discovery(spark: SparkSession, source: Source) -> DataFrame:
    """Rank the tables that each ``*_id`` column may reference by value overlap.

    The ranking ignores names and known foreign keys, so it is evidence for or against a join.
    """
    tables = open_source(spark, source)

    def unpivot_foreign_keys(name: str) -> DataFrame:
        columns = [column for column in tables[name].columns if column.endswith("_id")]
        values = tables[name].unpivot([], columns, "link", "value")
        return values.withColumn("link", F.concat(F.lit(f"{name}."), "link"))

    def select_candidate_ids(name: str) -> DataFrame:
        candidate = (
            F.concat(F.lit(f"{name}."), "kind") if name in UNION_TABLES else F.lit(name)
        )
        return tables[name].select(
            candidate.alias("candidate"), F.col("id").alias("value")
        )

    table_names = (
        "requests",
        *REQUEST_CHILDREN,
        "bookings",
        "booking_addresses",
        *UNION_TABLES,
    )
    overlaps = profile_value_overlaps(
        union_by_name(map(unpivot_foreign_keys, table_names)),
        union_by_name(map(select_candidate_ids, table_names)),
    )
    similarity_window = Window.partitionBy("link").orderBy(F.desc("similarity"))
    return overlaps.withColumn(
        "candidate_rank", F.rank().over(similarity_window).cast("long")
    )


def approx_hot_keys(
    spark: SparkSession, source: Source, min_share: float = 0.0075
) -> DataFrame:
    """Estimate each table's hot keys in a single pass without shuffling its rows.

    By default, every id found in at least 1% of rows is reported, and none below 0.5%.
    """
    tables = open_source(spark, source)
    columns = {key: source_column(tables, key) for key in SKEW_PRONE_KEYS}
    return estimate_frequent_values(
        union_with_labels(columns, "link", "value"), min_share
    )


def source_viability_gate(
    spark: SparkSession, source: Source, window: TimeWindow = defaults.WINDOW
) -> DataFrame:
    """Summarize the window's child counts and missing data in one row for pre-publish review."""
    tables = open_source(spark, source)
    requests = get_requests_in_window(tables, window)
    request_scope, booking_scope = KeyScope.measure(requests, "id", "booking_id")

    events = request_scope.prefilter(tables["status_events"], "request_id").groupBy(
        "request_id"
    )
    filings = request_scope.prefilter(tables["consecutive_ministries"], "request_id")
    per_request = join_rollups(
        requests.selectExpr("id AS request"),
        "request",
        "request_id",
        events.agg(
            F.count("*").alias("events"),
            F.count_if(F.isnull(OLD_STATUS)).alias("geneses"),
        ),
        filings.groupBy("request_id").agg(F.count("*").alias("filings")),
    )

    address_conditions = {
        "loads": "load_address",
        "unloads": "unload_address",
        "both_roles": F.col("load_address") & F.col("unload_address"),
        "null_addresses": F.isnull("address_id"),
    }
    booking_addresses = booking_scope.prefilter(
        tables["booking_addresses"], "booking_id"
    ).groupBy("booking_id")
    per_booking = join_rollups(
        booking_scope.restrict(tables["bookings"], "id").selectExpr("id AS booking"),
        "booking",
        "booking_id",
        booking_addresses.agg(
            F.count("*").alias("addresses"), *conditional_counts(address_conditions)
        ),
    )

    return union_by_name([per_request, per_booking]).agg(
        F.count("request").alias("window_requests"),
        F.avg("events").alias("mean_events"),
        F.max("events").alias("max_events"),
        F.count_if(F.col("geneses") == 1).alias("one_genesis"),
        F.count_if(F.col("filings") > 1).alias("multi_manifest"),
        F.count("booking").alias("window_bookings"),
        F.avg("addresses").alias("mean_addresses"),
        F.max("addresses").alias("max_addresses"),
        F.count_if(F.col("loads") > 1).alias("multi_load"),
        F.count_if(F.col("unloads") > 1).alias("multi_unload"),
        total("both_roles").alias("both_roles"),
        total("null_addresses").alias("null_addresses"),
    )
