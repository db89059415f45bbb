"""Event log outputs for analysts: decoded, paginated, and parsed back from JSON."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulview import defaults
from haulview.functions.json_text import json_text, may_be_json_object, normalize_json
from haulview.functions.times import TimeWindow
from haulview.operators.histories import paginate_history, explode_history
from haulview.operators.joins import join_many_to_one
from haulview.plans.rollups import DECODED_ORDER, decode_events, event_record
from haulview.plans.schema import EVENT_RECORD, KEY
from haulview.plans.topics import request_event_history
from haulview.sources.scratch import materialize, output_folder, write_table
from haulview.sources.tables import Source, open_source


def decode_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Return every event with its previous and current status names.

    Includes initial events and events with unknown statuses.
    """
    tables = open_source(spark, source)
    return decode_events(tables["status_events"], tables["requeststatuses"]).select(
        "evento_id",
        "request_id",
        "fecha_hora",
        "estado_anterior",
        "estado_actual",
        "comentario",
        "is_genesis",
        "status_known",
    )


def normalize_json_comments(spark: SparkSession, source: Source) -> DataFrame:
    """Canonicalize JSON object comments, adding the first event id and event count for each value.

    Devices vary in whitespace, key order and escaping, which would otherwise look like changes.
    """
    events = open_source(spark, source)["status_events"]
    candidates = events.where(may_be_json_object("comment"))
    parsed = materialize(
        candidates.select("id", normalize_json("comment").alias("normalized"))
    )
    json_comments = parsed.where(F.isnotnull("normalized"))
    duplicate_stats = json_comments.groupBy("normalized").agg(
        F.min("id").alias("first_id"), F.count("*").alias("equal_events")
    )
    return join_many_to_one(json_comments, duplicate_stats, "normalized", row_id="id")


def event_history_pages(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    page_size: int = 1000,
) -> DataFrame:
    """Write every request's history as paginated JSON to avoid oversized rows."""
    tables = open_source(spark, source)
    events = tables["status_events"].where(F.isnotnull("request_id"))
    decoded = decode_events(events, tables["requeststatuses"])
    pages = paginate_history(
        decoded, "request_id", DECODED_ORDER, event_record(), page_size
    ).select(
        "request_id",
        "page",
        F.size("records").cast("long").alias("event_count"),
        F.element_at("records", 1)["evento_id"].alias("first_event_id"),
        F.element_at("records", -1)["evento_id"].alias("last_event_id"),
        json_text("records").alias("eventos_detalle"),
    )
    return write_table(pages, output_folder(spark, output_dir, "history-pages"))


def unpack_event_history(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    window: TimeWindow = defaults.WINDOW,
) -> DataFrame:
    """Publish the window's histories as JSON, then parse typed events from that output alone."""
    histories = request_event_history(spark, source, window).select(
        KEY, "eventos_detalle"
    )
    published = write_table(histories, output_folder(spark, output_dir, "histories"))
    return explode_history(published, KEY, "eventos_detalle", EVENT_RECORD)
