"""Fleet utilization reports: fleet mix, active fleet size and double-booked vehicles."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulview import defaults
from haulview.functions.aggregates import last_activity, total
from haulview.functions.columns import is_distinct_from
from haulview.functions.times import day_of, date_literal, week_of
from haulview.operators.intervals import count_overlaps
from haulview.operators.joins import Lookup, enrich, keep_columns
from haulview.plans.dimensions import OWNERSHIP_FLAGS, affiliation
from haulview.plans.statuses import CANCELLED, DELIVERED, IN_TRANSIT, STATUS
from haulview.sources.scratch import materialize
from haulview.sources.tables import Source, open_source

# 2^14 HyperLogLog buckets give a 0.8% standard error, so a 5% error is about six sigma.
SKETCH_LOG_BUCKETS = 14


def fleet_mix_by_week(spark: SparkSession, source: Source) -> DataFrame:
    """Break down non-cancelled requests by week and affiliation (owned, affiliated or hired)."""
    tables = open_source(spark, source)
    vehicle_weeks = (
        tables["requests"]
        .where(is_distinct_from(STATUS, F.lit(CANCELLED)))
        .groupBy(week_of("created_at").alias("week_start"), "vehicle_id")
        .agg(F.count("*").alias("requests"), F.sum("load_weight").alias("weight"))
    )
    vehicle = Lookup(
        tables["vehicles"], "vehicle_id", OWNERSHIP_FLAGS, registered_id="id"
    )
    fleet_mix = (
        enrich(vehicle_weeks, keep_columns(*vehicle_weeks.columns), vehicle)
        .groupBy("week_start", affiliation().alias("affiliation"))
        .agg(
            total("requests").alias("request_count"),
            F.count("vehicle_id").alias("vehicle_count"),
            total("requests", F.isnull("registered_id")).alias("without_vehicle"),
            total("weight").alias("total_weight"),
        )
    )
    weekly_total = F.sum("request_count").over(Window.partitionBy("week_start"))
    return fleet_mix.withColumn("week_share", F.col("request_count") / weekly_total)


def approx_active_fleet(
    spark: SparkSession,
    source: Source,
    start: datetime = defaults.HISTORY_START,
    clock: datetime = defaults.CLOCK,
    window_days: int = defaults.WINDOW_DAYS,
) -> DataFrame:
    """Estimate distinct vehicles and truck drivers over a rolling window, per day and carrier.

    Requests are pre-aggregated into daily HyperLogLog sketches. Only the sketches are exploded
    across the report days they contribute to, then merged per report day.
    """
    requests = open_source(spark, source)["requests"]
    daily_sketches = requests.groupBy(
        day_of("created_at").alias("day"), "transport_company_id"
    ).agg(
        F.count("*").alias("requests"),
        F.hll_sketch_agg("vehicle_id", SKETCH_LOG_BUCKETS).alias("vehicles"),
        F.hll_sketch_agg("driver_id", SKETCH_LOG_BUCKETS).alias("drivers"),
    )

    def estimate_distinct(sketch_col: str) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(sketch_col))

    return (
        daily_sketches.withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
        )
        .withColumn("report_day", F.date_add("day", "days_later"))
        .where(
            F.col("report_day").between(
                date_literal(start.date()), date_literal(clock.date())
            )
        )
        .groupBy("report_day", "transport_company_id")
        .agg(
            F.sum("requests").alias("request_count"),
            estimate_distinct("vehicles").alias("vehicle_estimate"),
            estimate_distinct("drivers").alias("driver_estimate"),
        )
    )


def vehicle_double_booking(spark: SparkSession, source: Source) -> DataFrame:
    """Find trips whose reported transit interval overlaps another trip by the same vehicle."""
    tables = open_source(spark, source)
    status = F.col(STATUS)
    transit_intervals = (
        tables["status_events"]
        .where(status.isin(IN_TRANSIT, DELIVERED))
        .groupBy("request_id")
        .agg(
            F.min(F.when(status == IN_TRANSIT, F.col("created_at"))).alias(
                "started_at"
            ),
            last_activity("created_at", status == DELIVERED).alias("ended_at"),
        )
    )
    assignments = tables["requests"].selectExpr("id AS request_id", "vehicle_id")
    trips = assignments.join(transit_intervals, "request_id")
    trips = materialize(trips.where("vehicle_id IS NOT NULL AND started_at < ended_at"))
    overlap_counts = count_overlaps(
        trips, "vehicle_id", "request_id", "started_at", "ended_at"
    )
    return overlap_counts.where("overlap_count > 0")
