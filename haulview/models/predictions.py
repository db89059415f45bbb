"""Predict transit times, cancellation risks and prices for recent requests and bookings.

Each model trains only on rows created before the cutoff ``cut``, and scores all rows created since.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulview import defaults
from haulview.functions.columns import ColumnOrName, as_column
from haulview.functions.times import HOUR, elapsed, timestamp_ntz_literal
from haulview.models.regression import Predictors, predict_amount, predict_chance
from haulview.operators.joins import (
    Field,
    Lookup,
    join_rollups,
    enrich,
    join_many_to_one,
    keep_columns,
)
from haulview.plans import rollups
from haulview.plans.dimensions import LANE_COLUMNS, route_lookup
from haulview.plans.statuses import CANCELLED, STATUS
from haulview.sources.scratch import materialize
from haulview.sources.tables import Source, Tables, open_source

ROUTE_LEVELS = ("pathroute_id", "route_id", *LANE_COLUMNS)


def predict_transit_time(
    spark: SparkSession, source: Source, cut: datetime = defaults.WINDOW.start
) -> DataFrame:
    """Predict the seconds from the end of loading to delivery for each recent request."""
    tables = open_source(spark, source)
    booking_features = ("carconfig_id", "booking_type_id")
    requests = enrich(
        tables["requests"],
        {"request_id": "id", "log_planned": _safe_log("seconds_to_destiny")},
        {"loading_hour": F.hour("loading_date")},
        keep_columns("created_at", "load_weight"),
        Lookup(
            tables["bookings"],
            "booking_id",
            _route_hierarchy(tables),
            keep_columns(*booking_features),
        ),
    )
    transit_times = rollups.compute_transit_times(tables["status_events"])
    requests = materialize(
        join_rollups(requests, "request_id", "request_id", transit_times)
    )
    is_train = _is_before_cutoff(cut) & _is_before_cutoff(cut, "delivered_at")

    # Impute a missing planned time with the training mean for its path, on the log scale.
    path_means = (
        requests.where(is_train)
        .groupBy("pathroute_id")
        .agg(F.avg("log_planned").alias("usual"))
    )
    requests = join_many_to_one(
        requests, path_means, "pathroute_id", row_id="request_id"
    )
    planned = F.coalesce("log_planned", "usual")
    predictors = Predictors(
        [*ROUTE_LEVELS, *booking_features, "loading_hour"],
        {
            "planned": planned,
            "planned_squared": planned * planned,
            "weight": _safe_log("load_weight"),
        },
        penalty=2.0,
    )
    train_df = requests.where(is_train)
    scoring_df = requests.where(~_is_before_cutoff(cut))
    scored = predict_amount(
        train_df, F.greatest("transit_seconds", F.lit(1.0)), scoring_df, predictors
    )
    return scored.selectExpr(
        "request_id",
        "transit_seconds AS actual_seconds",
        "prediction AS predicted_seconds",
    )


def predict_cancellation(
    spark: SparkSession, source: Source, cut: datetime = defaults.WINDOW.start
) -> DataFrame:
    """Predict each recent request's cancellation risk from features known at creation time."""
    tables = open_source(spark, source)
    request_features = ("has_auction", "exclusive_fleet", "transport_company_id")
    booking_features = ("booking_type_id", "bigcustomer_id")
    requests = enrich(
        tables["requests"],
        {"request_id": "id", "lead_hours": elapsed("created_at", "loading_date", HOUR)},
        keep_columns("created_at", *request_features),
        Lookup(tables["bookings"], "booking_id", keep_columns(*booking_features)),
    )
    cancellation_events = tables["status_events"].where(F.col(STATUS) == CANCELLED)
    cancellation_counts = cancellation_events.groupBy("request_id").count()
    labelled = join_rollups(requests, "request_id", "request_id", cancellation_counts)
    labelled = materialize(labelled.withColumn("cancelled", F.isnotnull("count")))

    predictors = Predictors(
        [*request_features, *booking_features],
        {"lead": _safe_log(F.col("lead_hours") + 1)},
        penalty=4.0,
    )
    train_df = labelled.where(_is_before_cutoff(cut))
    scoring_df = labelled.where(~_is_before_cutoff(cut))
    scored = predict_chance(train_df, F.col("cancelled"), scoring_df, predictors)
    return scored.selectExpr("request_id", "cancelled", "prediction AS risk")


def estimate_freight_price(
    spark: SparkSession, source: Source, cut: datetime = defaults.WINDOW.start
) -> DataFrame:
    """Estimate each recent booking's price, for imputing missing prices and detecting outliers."""
    tables = open_source(spark, source)
    booking_features = ("carconfig_id", "booking_type_id", "bigcustomer_id")
    fields = keep_columns("created_at", "freight_company", *booking_features)
    bookings = materialize(
        enrich(
            tables["bookings"], {"booking_id": "id"}, fields, _route_hierarchy(tables)
        )
    )

    price = F.col("freight_company")
    train_df = bookings.where(_is_before_cutoff(cut) & (price > 0))
    scoring_df = bookings.where(~_is_before_cutoff(cut))
    predictors = Predictors([*ROUTE_LEVELS, *booking_features], {}, penalty=0.5)
    scored = predict_amount(train_df, price, scoring_df, predictors)
    return scored.selectExpr(
        "booking_id", "freight_company", "prediction AS estimated_price"
    )


def _route_hierarchy(tables: Tables) -> Field:
    """Look up route levels, fine to coarse, so rare paths can back off to route and cities."""
    return route_lookup(
        tables,
        {"pathroute_id": "id", "route_id": "route_id"},
        [keep_columns(*LANE_COLUMNS)],
    )


def _is_before_cutoff(cut: datetime, time_column: str = "created_at") -> Column:
    return F.col(time_column) < timestamp_ntz_literal(cut)


def _safe_log(column: ColumnOrName) -> Column:
    """Return the natural logarithm, or null for non-positive values."""
    return F.when(as_column(column) > 0, F.log(column))
