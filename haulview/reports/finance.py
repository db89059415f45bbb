"""Finance reports: booking margins and outstanding trip balances."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulview import defaults
from haulview.functions.aggregates import total
from haulview.functions.columns import classify, is_distinct_from, is_true
from haulview.functions.times import DAY, timestamp_ntz_literal, month_of
from haulview.plans.rollups import select_active_settlements
from haulview.plans.statuses import CANCELLED, STATUS
from haulview.sources.tables import Source, open_source


def freight_margin_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Sum price, cost and margin by customer and month, with customer subtotals and a grand total.

    Each priced booking with at least one non-cancelled request is counted exactly once.
    """
    tables = open_source(spark, source)
    uncancelled_requests = tables["requests"].where(
        is_distinct_from(STATUS, F.lit(CANCELLED))
    )
    bookings = (
        tables["bookings"]
        .where("freight_company IS NOT NULL AND freight_driver IS NOT NULL")
        .join(
            uncancelled_requests.selectExpr("booking_id AS id").distinct(),
            "id",
            "left_semi",
        )
        .withColumn("booking_month", month_of("created_at"))
    )
    grain_conditions = {
        "total": F.grouping("bigcustomer_id") == 1,
        "customer": F.grouping("booking_month") == 1,
    }
    price = F.sum("freight_company")
    cost = F.sum("freight_driver")
    totals = bookings.rollup("bigcustomer_id", "booking_month").agg(
        F.count("*").alias("booking_count"),
        price.alias("price"),
        cost.alias("cost"),
        (price - cost).alias("margin"),
        F.count_if(F.col("freight_driver") > F.col("freight_company")).alias(
            "loss_bookings"
        ),
        classify(grain_conditions, default="customer_month").alias("grain"),
    )
    return totals.where("booking_count > 0").select("grain", *totals.columns[:-1])


def open_settlement_balances(
    spark: SparkSession, source: Source, clock: datetime = defaults.CLOCK
) -> DataFrame:
    """Sum the unpaid balances of active settlements per truck driver, bucketed by request age."""
    tables = open_source(spark, source)
    active = select_active_settlements(
        tables["liquidations"], "was_paid", "advance", "balance"
    )
    unpaid = active.where(~is_true("was_paid")).withColumnRenamed("request_id", "id")
    age = timestamp_ntz_literal(clock) - F.col("created_at")
    within_week = age <= F.lit(7 * DAY)
    within_month = age <= F.lit(30 * DAY)
    return (
        tables["requests"]
        .join(unpaid, "id")
        .groupBy("driver_id")
        .agg(
            F.count("*").alias("open_count"),
            total("advance").alias("advances"),
            total("balance").alias("balance_due"),
            total("balance", within_week).alias("due_recent"),
            total("balance", within_month & ~within_week).alias("due_month"),
            total("balance", ~within_month).alias("due_older"),
        )
    )
