"""Rank trips by how far they deviate from their lane's baseline."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulview.functions.columns import classify
from haulview.operators.joins import join_rollups, join_many_to_one
from haulview.operators.ordered import position, scan_groups
from haulview.plans import rollups
from haulview.plans.dimensions import LANE_COLUMNS
from haulview.plans.statuses import OLD_STATUS, STATUS
from haulview.reports.lanes import get_requests_with_lanes
from haulview.sources.scratch import materialize
from haulview.sources.tables import Source, open_source

# Prior weight of the network-wide quartiles on each lane, as a number of trips.
NETWORK_TRIPS = 2

# Prior weight of the network-wide transition frequencies on each lane, as a number of observations.
NETWORK_WEIGHT = 20

# Lower bound on the log-scale spread, so a low-variance lane does not amplify small differences.
MIN_SCALE = 0.1

# This relative gap between a settlement's components and total counts as one standard deviation.
IMBALANCE_UNIT = 0.02

# A trip is flagged at or above this many standard deviations.
ANOMALY_THRESHOLD = 3.5

_NORMAL_IQR = 1.349


def unusual_trip_detection(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all requests by how anomalous their status path, transit time or settlement is.

    Each of the three scores is in standard deviations from the lane's baseline, and is null when
    there is no data to score. ``score`` is their maximum and ``reason`` names that component.
    """
    tables = open_source(spark, source)
    amount_columns = ("agreed_value_to_pay_driver", "advance", "balance", "deductions")
    trips = join_rollups(
        get_requests_with_lanes(tables).withColumn("lane", F.struct(*LANE_COLUMNS)),
        "request_id",
        "request_id",
        rollups.compute_transit_times(tables["status_events"]),
        rollups.select_active_settlements(tables["liquidations"], *amount_columns),
    )
    trips = materialize(trips.withColumnRenamed("agreed_value_to_pay_driver", "agreed"))
    rarities = _path_rarities(tables["status_events"], trips)
    trips = materialize(trips.join(rarities, "request_id", "left"))

    deviations = _with_deviations(trips, ["rarity", "transit_seconds", "agreed"])
    imbalance = F.expr(
        "abs(try_divide(double(advance) + balance + deductions, agreed) - 1)"
    )
    scored = deviations.withColumns(
        {
            "path_score": F.expr("if(rarity_deviation < 0, 0, rarity_deviation)"),
            "timing_score": F.abs("transit_seconds_deviation"),
            "settlement_score": F.greatest(
                F.abs("agreed_deviation"), imbalance / IMBALANCE_UNIT
            ),
        }
    )

    components = {
        "path": "path_score",
        "timing": "timing_score",
        "settlement": "settlement_score",
    }
    score = F.greatest(*components.values(), F.lit(0.0))
    reason = classify(
        {name: F.col(column) == score for name, column in components.items()}
    )
    classified = scored.select(
        "request_id",
        *LANE_COLUMNS,
        *components.values(),
        score.alias("score"),
        reason.alias("reason"),
        (score >= ANOMALY_THRESHOLD).alias("unusual"),
    )
    with_sort_key = materialize(classified).withColumn("_order", -F.col("score"))
    ranked = scan_groups(
        with_sort_key, [], ["_order", "request_id"], trip_rank=position()
    )
    return ranked.drop("_order")


def lane_baselines(trips: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Compute ``<metric>_quartiles``, the quartiles of each metric's logarithm, per ``lane``.

    Each lane's quartiles are shrunk towards the network-wide quartiles. Lanes with fewer trips are
    shrunk more.
    """
    quartiles = {
        name: F.percentile_approx(F.log(name), [0.25, 0.5, 0.75]) for name in metrics
    }
    priors = trips.agg(
        *(column.alias(name) for name, column in quartiles.items())
    ).first()

    def shrink_quartiles(name: str) -> Column:
        trip_count = F.count(F.log(name))
        estimates = (
            (trip_count * quartiles[name][index] + NETWORK_TRIPS * prior)
            / (trip_count + NETWORK_TRIPS)
            for index, prior in enumerate(priors[name] or [0.0] * 3)
        )
        return F.array(*estimates).alias(f"{name}_quartiles")

    return trips.groupBy("lane").agg(*map(shrink_quartiles, metrics))


def _with_deviations(trips: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Add ``<metric>_deviation``, the robust z-score of each metric's logarithm on its lane."""

    def robust_z_score(name: str) -> Column:
        q1, median, q3 = (F.col(f"{name}_quartiles")[index] for index in range(3))
        return (F.log(name) - median) / F.greatest(
            (q3 - q1) / _NORMAL_IQR, F.lit(MIN_SCALE)
        )

    joined = join_many_to_one(
        trips, lane_baselines(trips, metrics), "lane", row_id="request_id"
    )
    return joined.withColumns(
        {f"{name}_deviation": robust_z_score(name) for name in metrics}
    )


def _path_rarities(events: DataFrame, trips: DataFrame) -> DataFrame:
    """Compute each request's ``rarity``: 1 / probability of its least likely status transition."""
    # Deduplicate transitions per request, so one very long history cannot skew the baseline.
    deduped = (
        events.where(F.isnotnull(STATUS))
        .select("request_id", OLD_STATUS, STATUS)
        .distinct()
    )
    with_lanes = deduped.join(trips.select("request_id", "lane"), "request_id")
    transition = F.struct("lane", OLD_STATUS, STATUS).alias("step")
    transitions = materialize(with_lanes.select("request_id", transition))

    def count_by(*keys: str) -> Column:
        return F.sum("count").over(
            Window.partitionBy(*(F.col("step")[key] for key in keys))
        )

    network_prob = count_by(OLD_STATUS, STATUS) / count_by(OLD_STATUS)
    observations = count_by("lane", OLD_STATUS) + NETWORK_WEIGHT
    lane_prob = (F.col("count") + NETWORK_WEIGHT * network_prob) / observations
    probabilities = (
        transitions.groupBy("step").count().select("step", lane_prob.alias("chance"))
    )

    scored = join_many_to_one(transitions, probabilities, "step", row_id="request_id")
    return scored.groupBy("request_id").agg((1 / F.min("chance")).alias("rarity"))
