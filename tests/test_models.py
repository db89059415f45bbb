"""Tests for predictions on holdout data and the ranking of injected anomalies."""

import math
import random
from datetime import timedelta
from statistics import mean, median

import pytest
from pyspark.sql import functions as F

from haulview.models.anomalies import (
    NETWORK_TRIPS,
    lane_baselines,
    unusual_trip_detection,
)
from haulview.models.predictions import (
    estimate_freight_price,
    predict_cancellation,
    predict_transit_time,
)
from haulview.models.regression import Predictors, predict_amount, predict_chance
from tests.support import (
    ago,
    collect_rows_by_key,
    run_duckdb_query,
    write_source_tables,
)

REQUEST_FACTS_SQL = """
    WITH loaded AS (
        SELECT id, created_at, (
            SELECT max(created_at) FROM status_events
            WHERE request_id = requests.id AND requeststatus_id = 7
        ) AS loaded_at
        FROM requests
    )
    SELECT
        id,
        created_at,
        loaded_at,
        (
            SELECT min(created_at) FROM status_events
            WHERE request_id = loaded.id AND requeststatus_id = 13 AND created_at >= loaded_at
        ) AS ended_at,
        EXISTS (SELECT 1 FROM status_events WHERE request_id = loaded.id AND requeststatus_id = 15)
            AS cancelled
    FROM loaded
"""
TRAINING_CUTOFF = ago(days=7)


def get_transit_seconds(fact):
    return fact["ended_at"] and (fact["ended_at"] - fact["loaded_at"]).total_seconds()


def get_transit_times_before_cutoff(facts):
    completed = [fact for fact in facts if fact["ended_at"]]
    return [
        get_transit_seconds(fact)
        for fact in completed
        if max(fact["created_at"], fact["ended_at"]) < TRAINING_CUTOFF
    ]


def make_trip_events(request_id, start, statuses, hours):
    """Build a request's status events one minute apart, delaying the last by ``hours``."""
    timestamps = [start + timedelta(minutes=step) for step in range(len(statuses))]
    timestamps[-1] += timedelta(hours=hours)
    return [
        {
            "id": 100 * request_id + step,
            "request_id": request_id,
            "requeststatatusold_id": [None, *statuses][step],
            "requeststatus_id": status,
            "created_at": timestamps[step],
        }
        for step, status in enumerate(statuses)
    ]


def test_every_recent_request_has_actuals_and_valid_predictions(spark, folder):
    facts = run_duckdb_query(folder, REQUEST_FACTS_SQL)
    recent_facts = {
        fact["id"]: fact for fact in facts if fact["created_at"] >= TRAINING_CUTOFF
    }
    has_training_data = bool(get_transit_times_before_cutoff(facts))
    transits = collect_rows_by_key(predict_transit_time(spark, folder), "request_id")
    risks = collect_rows_by_key(predict_cancellation(spark, folder), "request_id")
    assert transits.keys() == risks.keys() == recent_facts.keys()
    for request_id, fact in recent_facts.items():
        assert transits[request_id]["actual_seconds"] == get_transit_seconds(fact)
        predicted = transits[request_id]["predicted_seconds"]
        assert 0 <= predicted < math.inf if has_training_data else predicted is None
        assert risks[request_id]["cancelled"] is fact["cancelled"]
        assert 0 <= risks[request_id]["risk"] <= 1


def test_every_recent_booking_has_positive_price_estimate(spark, folder):
    recent_bookings = run_duckdb_query(
        folder,
        f"SELECT id, freight_company FROM bookings WHERE created_at >= '{TRAINING_CUTOFF}'",
    )
    prices = estimate_freight_price(spark, folder).collect()
    assert sorted(row[:2] for row in prices) == sorted(
        tuple(row.values()) for row in recent_bookings
    )
    assert all(0 < row.estimated_price < math.inf for row in prices)


def test_transit_time_model_outperforms_median_baseline(spark, given_folder):
    baseline = median(
        get_transit_times_before_cutoff(
            run_duckdb_query(given_folder, REQUEST_FACTS_SQL)
        )
    )
    holdout = predict_transit_time(spark, given_folder).dropna().collect()
    mae = mean(abs(row.predicted_seconds - row.actual_seconds) for row in holdout)
    assert mae <= 0.75 * mean(abs(baseline - row.actual_seconds) for row in holdout)


def test_cancellation_model_meets_minimum_auc(spark, given_folder):
    holdout = predict_cancellation(spark, given_folder).collect()
    positive_scores = [row.risk for row in holdout if row.cancelled]
    negative_scores = [row.risk for row in holdout if not row.cancelled]
    assert (
        mean((a > b) + (a == b) / 2 for a in positive_scores for b in negative_scores)
        >= 0.65
    )


def test_price_model_outperforms_median_baseline(spark, given_folder):
    training_query = f"SELECT * FROM bookings WHERE created_at < '{TRAINING_CUTOFF}' AND freight_company > 0"
    baseline = median(
        float(row["freight_company"])
        for row in run_duckdb_query(given_folder, training_query)
    )
    holdout = (
        estimate_freight_price(spark, given_folder)
        .where("freight_company > 0")
        .collect()
    )
    relative_error = median(
        abs(row.estimated_price / float(row.freight_company) - 1) for row in holdout
    )
    assert relative_error <= 0.6 * median(
        abs(baseline / float(row.freight_company) - 1) for row in holdout
    )


def test_training_excludes_trips_ending_after_cutoff(spark, tmp_path):
    starts = {1: ago(days=20), 2: ago(days=8), 3: ago(days=2)}
    hours = {1: 5, 2: 48, 3: 30}
    folder = write_source_tables(
        tmp_path,
        requests=[{"id": n, "created_at": start} for n, start in starts.items()],
        status_events=[
            e for n in starts for e in make_trip_events(n, starts[n], [7, 13], hours[n])
        ],
    )
    (prediction,) = predict_transit_time(spark, folder).collect()
    assert prediction.predicted_seconds == pytest.approx(5 * 3600 + 60)


@pytest.mark.parametrize(
    ("predict", "label"), [(predict_amount, "id"), (predict_chance, "id > 0")]
)
def test_predictions_are_null_without_training_data(spark, predict, label):
    df = spark.range(3)
    scored_df = predict(
        df.limit(0), F.expr(label), df, Predictors(["id"], {}, penalty=1.0)
    )
    assert [row.prediction for row in scored_df.collect()] == [None] * 3


def test_predictions_stay_in_training_range_for_null_unseen_and_extreme_features(spark):
    schema = "kind long, size double, amount double"
    training_df = spark.createDataFrame(
        [(1, 1.0, 10.0), (2, 2.0, 40.0), (None, None, 20.0)], schema
    )
    scoring_df = spark.createDataFrame(
        [(None, None, None), (9, 1e300, None), (1, -5.0, None)], schema
    )
    predictors = Predictors(
        ["kind"], {"size": F.col("size"), "flat": F.lit(1.0)}, penalty=1.0
    )
    for row in predict_amount(
        training_df, F.col("amount"), scoring_df, predictors
    ).collect():
        assert 9.999 < row.prediction < 40.001


def test_every_request_has_unique_anomaly_rank(spark, folder):
    ranked = unusual_trip_detection(spark, folder).orderBy("trip_rank").collect()
    ids = [
        row["id"]
        for row in run_duckdb_query(folder, "SELECT id FROM requests ORDER BY id")
    ]
    assert sorted(row.request_id for row in ranked) == ids
    assert [row.trip_rank for row in ranked] == list(range(1, len(ids) + 1))
    scores = [row.score for row in ranked]
    assert scores == sorted(scores, reverse=True)
    assert all(0 <= score < math.inf for score in scores)


def test_injected_anomalies_rank_first_with_expected_reasons(spark, tmp_path):
    """Lane 1 takes about 5 hours and lane 2 about 40, so 40 hours is an outlier only on lane 1."""
    rng = random.Random(0)
    requests, events, settlements = [], [], []
    for n in range(1, 2001):
        lane = 1 if n <= 1000 else 2
        hours = (40 if lane == 2 or n == 1 else 5) * rng.uniform(0.9, 1.1)
        statuses = [1, 7, 15, 13] if n == 2 else [1, 7, 10, 13]
        agreed_amount = int(
            (9000 if lane == 2 or n == 3 else 1000) * rng.uniform(0.9, 1.1)
        )
        breakdown = {
            "advance": 500,
            "deductions": 0,
            "balance": agreed_amount - (0 if n == 4 else 500),
        }
        requests.append({"id": n, "created_at": ago(days=9), "booking_id": lane})
        events += make_trip_events(n, ago(days=9), statuses, hours)
        settlements.append(
            {
                "id": n,
                "request_id": n,
                "agreed_value_to_pay_driver": agreed_amount,
                **breakdown,
            }
        )
    folder = write_source_tables(
        tmp_path,
        requests=requests,
        status_events=events,
        liquidations=settlements,
        bookings=[{"id": n, "businessroute_id": n} for n in (1, 2)],
        businessroutes=[{"id": n, "pathroute_id": n} for n in (1, 2)],
        pathroutes=[{"id": n, "route_id": n} for n in (1, 2)],
        routes=[{"id": n, "from_city_id": 9, "to_city_id": n} for n in (1, 2)],
    )
    flagged = unusual_trip_detection(spark, folder).where("unusual").collect()
    reasons = {row.request_id: row.reason for row in flagged}
    assert reasons == {1: "timing", 2: "path", 3: "settlement", 4: "settlement"}
    assert {row.trip_rank for row in flagged} == {1, 2, 3, 4}


def test_lane_baselines_use_same_shrinkage_formula_for_all_sample_sizes(spark):
    trip_counts = {"one": 1, "four": 4, "five": 5}
    low_volume_trips = [
        (lane, math.exp(7)) for lane, count in trip_counts.items() for _ in range(count)
    ]
    trips_df = spark.createDataFrame(
        low_volume_trips + [("main", math.exp(1))] * 90, "lane string, hours double"
    )
    baselines = dict(lane_baselines(trips_df, ["hours"]).collect())
    for lane, count in trip_counts.items():
        assert baselines[lane] == pytest.approx(
            [(7 * count + NETWORK_TRIPS) / (count + NETWORK_TRIPS)] * 3
        )
