"""Per-topic extracts of the snapshot, for consumers who do not need all 119 columns.

Each request extract has exactly one row per request and reads only the tables it needs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulview import defaults
from haulview.functions.times import TimeWindow
from haulview.operators.joins import (
    CatalogLookup,
    Field,
    Lookup,
    join_rollups,
    enrich,
    keep_columns,
)
from haulview.operators.projection import project_columns
from haulview.operators.scoping import KeyScope, scope_children_via_bridge
from haulview.plans import dimensions, rollups
from haulview.plans.schema import KEY, SNAPSHOT
from haulview.sources.tables import Source, Tables, open_source, get_requests_in_window


def request_own_fields(
    spark: SparkSession, source: Source, window: TimeWindow = defaults.WINDOW
) -> DataFrame:
    """Return requests in the window with published names and types, plus status and carrier."""
    tables = open_source(spark, source)
    requests = get_requests_in_window(tables, window)
    enriched = enrich(requests, {KEY: "id"}, *dimensions.request_fields(tables))
    return enriched.withColumn(
        "valor_pago", F.col("valor_pago").cast(SNAPSHOT["valor_pago"].dataType)
    )


def request_vehicle_details(spark: SparkSession, source: Source) -> DataFrame:
    """Return each request's vehicle, its affiliation (owned, affiliated or hired) and trailer."""
    tables = open_source(spark, source)
    vehicle = Lookup(
        tables["vehicles"], "vehicle_id", *dimensions.vehicle_fields(tables)
    )
    trailer = Lookup(
        tables["trailers"], "trailer_id", *dimensions.trailer_fields(tables)
    )
    affiliation = dimensions.affiliation().alias("afiliacion_vehiculo")
    enriched = _enrich_requests(tables, vehicle, trailer)
    return enriched.select(KEY, *vehicle, affiliation, *trailer).drop(
        *dimensions.OWNERSHIP_FLAGS
    )


def request_driver_details(spark: SparkSession, source: Source) -> DataFrame:
    """Return the identification, name, address and contacts of each request's truck driver."""
    tables = open_source(spark, source)
    driver = Lookup(tables["people"], "driver_id", *dimensions.driver_fields(tables))
    return _enrich_requests(tables, driver)


def request_owners_and_holders(spark: SparkSession, source: Source) -> DataFrame:
    """Return the owner and holder of each request's vehicle and trailer."""
    tables = open_source(spark, source)
    vehicle_fields = dimensions.owner_and_holder_fields(tables, "vehiculo")
    trailer_fields = dimensions.owner_and_holder_fields(tables, "trailer")
    return _enrich_requests(
        tables,
        Lookup(tables["vehicles"], "vehicle_id", *vehicle_fields),
        Lookup(tables["trailers"], "trailer_id", *trailer_fields),
    )


def request_shipper_details(spark: SparkSession, source: Source) -> DataFrame:
    """Return each request's shipper and the paying customer for its booking."""
    tables = open_source(spark, source)
    return _enrich_requests(
        tables,
        Lookup(
            tables["loadgenerators"],
            "loadgenerator_id",
            *dimensions.shipper_fields(tables)
        ),
        Lookup(tables["bookings"], "booking_id", dimensions.payer_lookup(tables)),
    )


def request_booking_details(spark: SparkSession, source: Source) -> DataFrame:
    """Return the customer, business, vehicle requirements and prices of each request's booking."""
    tables = open_source(spark, source)
    booking = Lookup(
        tables["bookings"], "booking_id", *dimensions.booking_fields(tables)
    )
    return _enrich_requests(tables, booking)


def request_route(spark: SparkSession, source: Source) -> DataFrame:
    """Return each request's route, origin and destination.

    An unmatched foreign key produces nulls only in the columns that depend on it.
    """
    tables = open_source(spark, source)
    booking = Lookup(
        tables["bookings"], "booking_id", dimensions.route_names_lookup(tables)
    )
    return _enrich_requests(tables, booking)


def request_sites(spark: SparkSession, source: Source) -> DataFrame:
    """Return the sorted, distinct names of each request's loading and unloading sites."""
    tables = open_source(spark, source)
    sites = rollups.build_site_lists(tables["booking_addresses"], tables["addresses"])
    bookings = join_rollups(tables["bookings"], "id", "booking_id", sites)
    site_fields = keep_columns("planta_origen", "planta_destino")
    return _enrich_requests(tables, Lookup(bookings, "booking_id", site_fields))


def request_products(spark: SparkSession, source: Source) -> DataFrame:
    """Return the active product codes and descriptions for each request's business."""
    tables = open_source(spark, source)
    products = rollups.build_product_lists(
        tables["businessproducts"], tables["productcodes"]
    )
    product_fields = keep_columns("productos", "productos_descripcion")
    booking = Lookup(
        tables["bookings"],
        "booking_id",
        CatalogLookup(products, "business_id", product_fields),
    )
    return _enrich_requests(tables, booking)


def products_in_demand(
    spark: SparkSession, source: Source, window: TimeWindow = defaults.WINDOW
) -> DataFrame:
    """Return the active products of each business with a request in the window."""
    tables = open_source(spark, source)
    requests = get_requests_in_window(tables, window)
    products = scope_children_via_bridge(
        tables["businessproducts"],
        "business_id",
        tables["bookings"],
        requests,
        "booking_id",
    )
    product_lists = rollups.build_product_lists(products, tables["productcodes"])
    return product_lists.withColumnRenamed("id", "business_id")


def request_status_trail(
    spark: SparkSession, source: Source, window: TimeWindow = defaults.WINDOW
) -> DataFrame:
    """Return the status trail, latest status and its timestamp for each request in the window.

    Unknown statuses are excluded.
    """
    summaries = _window_event_summaries(open_source(spark, source), window)
    return summaries.select(KEY, "novedad", "ultimo_estado_novedad", "fecha_novedad")


def request_event_history(
    spark: SparkSession, source: Source, window: TimeWindow = defaults.WINDOW
) -> DataFrame:
    """Return the full history of each request in the window as a JSON array, or null if empty."""
    summaries = _window_event_summaries(open_source(spark, source), window)
    return summaries.select(
        KEY, F.zeroifnull("event_count").alias("event_count"), "eventos_detalle"
    )


def request_loading_milestone(spark: SparkSession, source: Source) -> DataFrame:
    """Return each request's latest loading-finished time and whether one was reported."""
    tables = open_source(spark, source)
    requests = _with_rollup(
        tables["requests"], rollups.get_loading_milestones(tables["status_events"])
    )
    return project_columns(
        requests,
        {
            KEY: KEY,
            "fecha_fin_cargue": "loaded_at",
            "reporto_fin_cargue": F.isnotnull("loaded_at"),
        },
    )


def request_manifest(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest filing per request, preferring those with a manifest number."""
    tables = open_source(spark, source)
    filings = rollups.select_preferred_filings(tables["consecutive_ministries"])
    return _with_rollup(tables["requests"], filings)


def request_deliveries(spark: SparkSession, source: Source) -> DataFrame:
    """Return each request's delivery counts and completion flag; nulls if it has no deliveries."""
    tables = open_source(spark, source)
    deliveries = rollups.summarize_deliveries(tables["comply_destinations"])
    return _with_rollup(tables["requests"], deliveries)


def request_settlement(spark: SparkSession, source: Source) -> DataFrame:
    """Return each request's active settlement, falling back to an annulled one, then to nulls."""
    tables = open_source(spark, source)
    return _with_rollup(
        tables["requests"], rollups.select_preferred_settlements(tables["liquidations"])
    )


def _enrich_requests(tables: Tables, *fields: Field) -> DataFrame:
    return enrich(tables["requests"], {KEY: "id"}, *fields)


def _with_rollup(requests: DataFrame, rollup: DataFrame) -> DataFrame:
    return join_rollups(
        project_columns(requests, {KEY: "id"}), KEY, "request_id", rollup
    )


def _window_event_summaries(tables: Tables, window: TimeWindow) -> DataFrame:
    requests = get_requests_in_window(tables, window)
    (scope,) = KeyScope.measure(requests, "id")
    summaries = rollups.summarize_events(
        tables["status_events"], tables["requeststatuses"], scope
    )
    return _with_rollup(requests, summaries)
