"""Lane reports: transit times and shortest paths between cities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulview.functions.times import HOUR, elapsed
from haulview.operators.joins import CatalogLookup, Lookup, enrich, keep_columns
from haulview.operators.paths import shortest_paths
from haulview.operators.quantiles import exact_percentiles
from haulview.plans import rollups
from haulview.plans.dimensions import LANE_COLUMNS, lane_lookup
from haulview.sources.scratch import materialize
from haulview.sources.tables import Source, Tables, open_source


def get_requests_with_lanes(tables: Tables, *columns: str) -> DataFrame:
    """Return ``request_id``, lane and ``columns`` per request. Unmatched routes give null lanes."""
    booking = Lookup(tables["bookings"], "booking_id", lane_lookup(tables))
    return enrich(
        tables["requests"], {"request_id": "id"}, booking, keep_columns(*columns)
    )


def lane_transit_times(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize the hours from loading completion to the last confirmed delivery, per lane."""
    tables = open_source(spark, source)
    last_deliveries = (
        tables["comply_destinations"]
        .where(rollups.is_confirmed_delivery())
        .groupBy("request_id")
        .agg(F.max("date_comply").alias("delivered_at"))
    )
    trips = (
        get_requests_with_lanes(tables)
        .join(rollups.get_loading_milestones(tables["status_events"]), "request_id")
        .join(last_deliveries, "request_id")
        .where("delivered_at >= loaded_at")
        .select(
            *LANE_COLUMNS,
            "request_id",
            elapsed("loaded_at", "delivered_at", HOUR).alias("hours")
        )
    )
    lane_stats = exact_percentiles(
        materialize(trips),
        LANE_COLUMNS,
        "hours",
        "request_id",
        {"median_hours": 0.5, "p90_hours": 0.9},
        [F.count("*").alias("trips"), F.avg("hours").alias("mean_hours")],
    )
    return enrich(
        lane_stats,
        keep_columns(*LANE_COLUMNS),
        CatalogLookup(tables["cities"], "from_city_id", origin="name"),
        CatalogLookup(tables["cities"], "to_city_id", destination="name"),
        keep_columns("trips", "mean_hours", "median_hours", "p90_hours"),
    )


def fastest_city_connections(spark: SparkSession, source: Source) -> DataFrame:
    """Compute all-pairs shortest paths by planned driving time, over the lanes used by requests.

    Requests are pre-aggregated to one mean time per lane, so the cost of the search depends only
    on the size of the route catalog.
    """
    requests = get_requests_with_lanes(open_source(spark, source), "seconds_to_destiny")
    lanes = materialize(
        requests.where("from_city_id <> to_city_id AND seconds_to_destiny > 0")
        .groupBy(*LANE_COLUMNS)
        .agg(F.expr("sum(seconds_to_destiny) div count(*) AS direct_seconds"))
    )
    paths = shortest_paths(lanes.toDF("origin", "destination", "cost"))
    return paths.toDF(*LANE_COLUMNS, "total_seconds", "legs").join(
        lanes, list(LANE_COLUMNS), "left"
    )
