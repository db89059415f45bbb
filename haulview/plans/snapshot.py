"""The wide snapshot: 34 tables denormalized into one 119-column row per request."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulview import defaults
from haulview.functions.times import TimeWindow
from haulview.operators.joins import (
    CatalogLookup,
    Lookup,
    StructLookup,
    join_rollups,
    enrich,
    resolve_lookups_separately,
    has_unique_ids,
    keep_columns,
)
from haulview.operators.ordered import sort_newest_first, rank_newest_first
from haulview.operators.projection import conform_schema
from haulview.operators.scoping import KeyScope, filter_referenced_rows
from haulview.plans import dimensions, rollups
from haulview.plans.schema import CREATED_AT, KEY, SNAPSHOT
from haulview.sources.schemas import REQUEST_CHILDREN
from haulview.sources.scratch import (
    Store,
    Workspace,
    materialize,
    output_folder,
    write_table,
)
from haulview.sources.tables import (
    Overlay,
    Source,
    Tables,
    open_source,
    get_requests_in_window,
    read_partitioned_by_range,
)


def build_snapshot(
    tables: Tables, requests: DataFrame, store: Store = materialize
) -> DataFrame:
    """Build one snapshot row per request. ``requests`` must be materialized and must not change.

    Before joining, each growing table is filtered to the rows these requests need, and each child
    table is rolled up to one row per request. The cost therefore scales with the number of input
    requests rather than the size of the full history.
    """
    request_scope, booking_scope = KeyScope.measure(requests, "id", "booking_id")
    key_ranges = dict.fromkeys(REQUEST_CHILDREN, request_scope.span("request_id")) | {
        "bookings": booking_scope.span("id"),
        "booking_addresses": booking_scope.span("booking_id"),
    }
    tables = Overlay(
        tables,
        **{
            name: read_partitioned_by_range(tables, name, r)
            for name, r in key_ranges.items()
        },
    )
    tables = _with_pruned_registry(tables, requests, booking_scope, store)

    def read_child_table(name: str) -> DataFrame:
        return request_scope.prefilter(tables[name], "request_id")

    large_lookups = _large_dimension_lookups(tables, booking_scope)
    struct_lookups = [
        StructLookup(name, lookup) for name, lookup in large_lookups.items()
    ]
    shuffle_lookups = [lookup for lookup in struct_lookups if lookup.may_shuffle()]
    separate_lookups = (
        shuffle_lookups if len(shuffle_lookups) > 1 and has_unique_ids(requests) else []
    )
    chained_lookups = (
        lookup for lookup in struct_lookups if lookup not in separate_lookups
    )
    joined = join_rollups(
        enrich(
            requests, {KEY: "id"}, *dimensions.request_fields(tables), *chained_lookups
        ),
        KEY,
        "request_id",
        *resolve_lookups_separately(requests, "request_id", *separate_lookups),
        rollups.select_preferred_filings(read_child_table("consecutive_ministries")),
        rollups.summarize_deliveries(read_child_table("comply_destinations")),
        rollups.select_preferred_settlements(read_child_table("liquidations")),
        rollups.summarize_events(
            tables["status_events"], tables["requeststatuses"], request_scope
        ),
    )
    flattened = joined.selectExpr("*", *(f"{name}.*" for name in large_lookups))
    derived_columns = {
        "afiliacion_vehiculo": dimensions.affiliation(),
        "reporto_fin_cargue": F.isnotnull("fecha_fin_cargue"),
    }
    return conform_schema(flattened.withColumns(derived_columns), SNAPSHOT)


def request_snapshot(
    spark: SparkSession,
    source: Source,
    window: TimeWindow = defaults.WINDOW,
    store: Store = materialize,
) -> DataFrame:
    """Return the snapshot row for each request created in the window.

    Requests are read once, so a concurrent insert into a live source is never partially included.
    """
    tables = open_source(spark, source)
    return build_snapshot(tables, store(get_requests_in_window(tables, window)), store)


def write_report(
    spark: SparkSession,
    source: Source,
    output_dir: str,
    clock: datetime,
    window_days: int,
) -> DataFrame:
    """Write the snapshot of recent and future-dated requests to a new directory, newest first.

    Reading the part files in name order preserves the sort order. No sync target is involved.
    """
    window = TimeWindow.trailing(clock, window_days, bounded=False)
    with Workspace(spark) as workspace:
        # Materialize because a sort reads its input twice, first to sample range partition bounds.
        snapshot = workspace.materialize(
            request_snapshot(spark, source, window, workspace.materialize)
        )
        return write_table(sort_newest_first(snapshot, CREATED_AT, KEY), output_dir)


def analyst_report(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    clock: datetime = defaults.CLOCK,
    window_days: int = defaults.WINDOW_DAYS,
) -> DataFrame:
    """Write the analyst report and read back each row's rank and summary columns."""
    output_dir = output_folder(spark, output_dir, "analyst-report")
    report = write_report(spark, source, output_dir, clock, window_days)
    summary_columns = [
        "estado_solicitud",
        "cliente",
        "placa_vehiculo",
        "ruta",
        "novedad",
    ]
    ranked = rank_newest_first(report, CREATED_AT, KEY, "report_rank")
    return ranked.select("report_rank", KEY, CREATED_AT, *summary_columns)


def _with_pruned_registry(
    tables: Tables, requests: DataFrame, booking_scope: KeyScope, store: Store
) -> Tables:
    """Filter each registry table to its referenced rows, once for all joins that use it."""
    vehicles = filter_referenced_rows(
        tables["vehicles"], store, requests.select("vehicle_id")
    )
    trailers = filter_referenced_rows(
        tables["trailers"], store, requests.select("trailer_id")
    )
    owner_holder_ids = (
        units.select("owner_id", "holder_id") for units in (vehicles, trailers)
    )
    people = filter_referenced_rows(
        tables["people"], store, requests.select("driver_id"), *owner_holder_ids
    )
    payer_ids = booking_scope.prefilter(tables["bookings"], "id").select("paga_id")
    shippers = filter_referenced_rows(
        tables["loadgenerators"], store, requests.select("loadgenerator_id"), payer_ids
    )
    return Overlay(
        tables,
        vehicles=vehicles,
        trailers=trailers,
        people=people,
        loadgenerators=shippers,
    )


def _large_dimension_lookups(
    tables: Tables, booking_scope: KeyScope
) -> dict[str, Lookup]:
    """Return the five lookups that may shuffle, narrowest first, with catalog values resolved."""
    return {
        "shipper": Lookup(
            tables["loadgenerators"],
            "loadgenerator_id",
            *dimensions.shipper_fields(tables),
        ),
        "vehicle": Lookup(
            tables["vehicles"],
            "vehicle_id",
            *dimensions.vehicle_fields(tables),
            *dimensions.owner_and_holder_fields(tables, "vehiculo"),
        ),
        "trailer": Lookup(
            tables["trailers"],
            "trailer_id",
            *dimensions.trailer_fields(tables),
            *dimensions.owner_and_holder_fields(tables, "trailer"),
        ),
        "person": Lookup(
            tables["people"], "driver_id", *dimensions.driver_fields(tables)
        ),
        "booking": _booking_lookup(tables, booking_scope),
    }


def _booking_lookup(tables: Tables, scope: KeyScope) -> Lookup:
    addresses = scope.prefilter(tables["booking_addresses"], "booking_id")
    sites = rollups.build_site_lists(addresses, tables["addresses"])
    products = rollups.build_product_lists(
        tables["businessproducts"], tables["productcodes"]
    )
    return Lookup(
        join_rollups(
            scope.prefilter(tables["bookings"], "id"), "id", "booking_id", sites
        ),
        "booking_id",
        *dimensions.booking_fields(tables),
        dimensions.route_names_lookup(tables),
        dimensions.payer_lookup(tables),
        CatalogLookup(products, "business_id", productos="productos"),
        keep_columns("planta_origen", "planta_destino"),
    )
