"""Child tables rolled up to one row per parent key, so that joining them causes no fan-out."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulview.functions.aggregates import (
    all_complete,
    conditional_counts,
    concat_distinct,
    event_history,
    concat_json_arrays,
    last_activity,
    latest_value,
    concat_ordered,
)
from haulview.functions.times import elapsed
from haulview.operators.joins import (
    CatalogLookup,
    enrich,
    join_many_to_one,
    keep_columns,
    join_required_lookup,
)
from haulview.operators.preference import (
    deduplicate_prefer_active,
    deduplicate_prefer_complete,
)
from haulview.operators.projection import project_columns
from haulview.operators.scoping import KeyScope
from haulview.operators.segments import SEGMENT, Segments
from haulview.plans.schema import EVENT_RECORD
from haulview.plans.statuses import (
    DELIVERED,
    EVENT_ORDER,
    LOADING_FINISHED,
    OLD_STATUS,
    STATUS,
)

TRAIL_SEPARATOR = " -> "
LIST_SEPARATOR = ", "

# Spark limits a single string value to about 2 GiB.
MAX_HISTORY_BYTES = 2**31 - 2**10

# Event sort keys (timestamp, id), as named in the output of ``decode_events``.
DECODED_ORDER = ("fecha_hora", "evento_id")


def decode_events(
    events: DataFrame, statuses: DataFrame, *extra_columns: str
) -> DataFrame:
    """Rename event columns to their published names and look up the old and new status names.

    All events are kept: an initial event has a null old status, and an unknown status a null name.
    ``status_known`` distinguishes an unknown status from a known one whose name is null.
    """
    decoded = enrich(
        events,
        {"evento_id": "id", "request_id": "request_id", "fecha_hora": "created_at"},
        CatalogLookup(statuses, OLD_STATUS, estado_anterior="name"),
        CatalogLookup(statuses, STATUS, estado_actual="name", status_known="id"),
        {"comentario": "comment", "is_genesis": F.isnull(OLD_STATUS)},
        keep_columns(STATUS, *extra_columns),
    )
    return decoded.withColumn("status_known", F.isnotnull("status_known"))


def event_record() -> Column:
    """Build the struct for one decoded event in the published history."""
    return F.struct(*EVENT_RECORD.names)


def loading_finished_at(timestamp_col: str = "created_at") -> Column:
    """Return an aggregate expression for the time of a request's latest loading-finished event."""
    return last_activity(timestamp_col, F.col(STATUS) == LOADING_FINISHED)


def is_confirmed_delivery() -> Column:
    """Return a predicate for accomplished, non-annulled deliveries. Null flags do not match."""
    return F.col("accomplished") & ~F.col("annulled")


def summarize_events(
    events: DataFrame, statuses: DataFrame, requests: KeyScope
) -> DataFrame:
    """Aggregate events to one summary row per ``request_id`` in scope.

    One aggregation computes the status trail, latest status, loading milestone and JSON history,
    and Spark prunes the columns a caller does not select. The trail and latest status use only
    known statuses; the other columns use every event.

    Skewed requests are split into segments that are sorted and serialized in parallel. Only the
    final concatenation runs in a single task, which is required to produce a single value.
    """
    segments = Segments.find(
        requests.in_range(events, "request_id"), ["request_id"], EVENT_ORDER
    )
    events = requests.restrict(events, "request_id")
    is_known = F.col("status_known")
    agg_exprs = [
        F.count("*").alias("event_count"),
        concat_ordered("estado_actual", DECODED_ORDER, TRAIL_SEPARATOR).alias(
            "novedad"
        ),
        latest_value("estado_actual", DECODED_ORDER, is_known).alias(
            "ultimo_estado_novedad"
        ),
        last_activity("fecha_hora", is_known).alias("fecha_novedad"),
        loading_finished_at("fecha_hora").alias("fecha_fin_cargue"),
        event_history(event_record(), DECODED_ORDER).alias("eventos_detalle"),
    ]
    if not segments:
        # Partial aggregation does not shrink lists, so shuffle the raw events before decoding them.
        decoded = decode_events(events.repartition("request_id"), statuses)
        return (
            decoded.sortWithinPartitions("request_id")
            .groupBy("request_id")
            .agg(*agg_exprs)
        )

    decoded = decode_events(segments.number(events), statuses, SEGMENT)
    segment_summaries = decoded.groupBy("request_id", SEGMENT).agg(*agg_exprs)
    any_known = F.isnotnull("fecha_novedad")
    return segment_summaries.groupBy("request_id").agg(
        F.sum("event_count").alias("event_count"),
        concat_ordered("novedad", [SEGMENT], TRAIL_SEPARATOR).alias("novedad"),
        latest_value("ultimo_estado_novedad", [SEGMENT], any_known).alias(
            "ultimo_estado_novedad"
        ),
        last_activity("fecha_novedad").alias("fecha_novedad"),
        last_activity("fecha_fin_cargue").alias("fecha_fin_cargue"),
        _merge_history_chunks().alias("eventos_detalle"),
    )


def _merge_history_chunks() -> Column:
    """Merge a request's history chunks, raising an error with its id if the result is too large."""
    exceeds_limit = F.sum(F.octet_length("eventos_detalle")) > MAX_HISTORY_BYTES
    message = "the history of request %d does not fit in one cell; export it in pages"
    error = F.raise_error(F.format_string(message, "request_id"))
    return F.when(exceeds_limit, error).otherwise(
        concat_json_arrays("eventos_detalle", [SEGMENT])
    )


def get_loading_milestones(events: DataFrame) -> DataFrame:
    """Return the latest loading-finished time (``loaded_at``) per ``request_id`` that has one."""
    loading_events = events.where(F.col(STATUS) == LOADING_FINISHED)
    return loading_events.groupBy("request_id").agg(
        loading_finished_at().alias("loaded_at")
    )


def compute_transit_times(events: DataFrame) -> DataFrame:
    """Compute ``delivered_at`` and ``transit_seconds`` for requests delivered since loading."""
    deliveries = events.where(F.col(STATUS) == DELIVERED)
    return (
        join_many_to_one(
            deliveries, get_loading_milestones(events), "request_id", "inner", "id"
        )
        .where("created_at >= loaded_at")
        .groupBy("request_id")
        .agg(
            F.min("created_at").alias("delivered_at"),
            F.min(elapsed("loaded_at", "created_at")).alias("transit_seconds"),
        )
    )


def select_preferred_filings(filings: DataFrame) -> DataFrame:
    """Select the latest filing per ``request_id``, preferring those with a manifest number."""
    return project_columns(
        deduplicate_prefer_complete(filings, "request_id", "consecutive_manifest"),
        {
            "request_id": "request_id",
            "manifiesto": "consecutive_manifest",
            "remesa": "consecutive_remesa",
            "filing_id": "id",
        },
    )


def summarize_deliveries(deliveries: DataFrame) -> DataFrame:
    """Count delivery confirmations per ``request_id`` and flag fully delivered trips."""
    count_conditions = {
        "cumplidos_ok": "accomplished",
        "cumplidos_anulados": "annulled",
    }
    return deliveries.groupBy("request_id").agg(
        F.count("*").alias("cumplidos_total"),
        *conditional_counts(count_conditions),
        last_activity("date_comply").alias("fecha_ultimo_cumplido"),
        all_complete("accomplished", excluded="annulled").alias("viaje_cumplido"),
    )


def select_preferred_settlements(settlements: DataFrame) -> DataFrame:
    """Select the latest settlement per ``request_id``, preferring active over annulled ones."""
    return project_columns(
        deduplicate_prefer_active(settlements, "request_id", "date_annulled"),
        {
            "request_id": "request_id",
            "liquidacion_consecutivo": "consecutive",
            "anticipos_girados": "advance",
            "saldo_liquidacion": "balance",
            "deducciones": "deductions",
            "valor_acordado_conductor": "agreed_value_to_pay_driver",
            "liquidacion_pagada": "was_paid",
            "liquidacion_legalizada": "legalized",
            "liquidacion_anulada": F.isnotnull("date_annulled"),
        },
    )


def select_active_settlements(settlements: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` from the latest active settlement of each ``request_id`` that has one."""
    active = settlements.where(F.isnull("date_annulled"))
    return active.groupBy("request_id").agg(
        *(F.max_by(c, "id").alias(c) for c in columns)
    )


def build_site_lists(booking_addresses: DataFrame, addresses: DataFrame) -> DataFrame:
    """List the distinct loading and unloading site names per ``booking_id``.

    List size is bounded by the site catalog, regardless of how many rows a booking has.
    """
    sites = join_required_lookup(
        booking_addresses, CatalogLookup(addresses, "address_id", site="name")
    )
    return sites.groupBy("booking_id").agg(
        concat_distinct("site", LIST_SEPARATOR, F.col("load_address")).alias(
            "planta_origen"
        ),
        concat_distinct("site", LIST_SEPARATOR, F.col("unload_address")).alias(
            "planta_destino"
        ),
    )


def build_product_lists(products: DataFrame, product_codes: DataFrame) -> DataFrame:
    """List active product codes and descriptions per business ``id``, ordered by product id."""
    active_products = enrich(
        products.where("status"),
        {"product_id": "id", "id": "business_id", "description": "description"},
        CatalogLookup(product_codes, "productcode_id", code="value"),
    )
    return active_products.groupBy("id").agg(
        concat_ordered("code", ["product_id"], LIST_SEPARATOR).alias("productos"),
        concat_ordered("description", ["product_id"], LIST_SEPARATOR).alias(
            "productos_descripcion"
        ),
    )
