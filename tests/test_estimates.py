"""Tests that sketch estimates match exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right

from haulview.audits.relations import SKEW_PRONE_KEYS, approx_hot_keys
from haulview.operators.profiling import estimate_frequent_values
from haulview.plain_sql import load_statement
from haulview.reports.fleet import approx_active_fleet
from haulview.reports.process import approx_milestone_quantiles
from tests.support import run_duckdb_query


def test_active_fleet_estimate_is_within_five_percent(spark, folder):
    estimates = {
        row[:2]: row[2:] for row in approx_active_fleet(spark, folder).collect()
    }
    exact = run_duckdb_query(
        folder, load_statement("haulview.reports", "exact_active_fleet")
    )
    assert len(estimates) == len(exact)
    for day, carrier, expected_requests, *exact_counts in map(dict.values, exact):
        request_count, *estimated_counts = estimates[day, carrier]
        assert request_count == expected_requests
        for estimate, count in zip(estimated_counts, exact_counts, strict=True):
            assert abs(estimate - count) <= (max(3, 0.05 * count) if count else 0)


def test_large_fleet_estimate_is_within_five_percent(spark):
    requests = spark.range(300_000).selectExpr(
        "TIMESTAMP_NTZ '2026-01-09' + make_dt_interval(int(id % 7)) AS created_at",
        "1L AS transport_company_id",
        "id % 100003 AS vehicle_id",
        "CAST(NULL AS BIGINT) AS driver_id",
    )
    daily_estimates = approx_active_fleet(spark, {"requests": requests})
    last_day = daily_estimates.where("report_day = DATE '2026-01-15'").first()
    assert abs(last_day.vehicle_estimate - 100_003) < 5000
    assert (last_day.request_count, last_day.driver_estimate) == (300_000, 0)


def test_milestone_quantile_rank_error_is_within_half_a_percent(spark, folder):
    estimates = {
        row[:2]: row[2:] for row in approx_milestone_quantiles(spark, folder).collect()
    }
    exact = run_duckdb_query(
        folder, load_statement("haulview.reports", "milestone_waits")
    )
    assert len(estimates) == len(exact)
    for week, status, wait_times in map(dict.values, exact):
        count, *quantiles = estimates[week, status]
        assert count == len(wait_times)
        assert (
            wait_times[0]
            <= quantiles[0]
            <= quantiles[1]
            <= quantiles[2]
            <= wait_times[-1]
        )
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert bisect_left(wait_times, value) <= (probability + 0.005) * count + 1
            assert bisect_right(wait_times, value) >= (probability - 0.005) * count - 1


def test_hot_keys_include_frequent_values_and_exclude_rare_values(spark, folder):
    hot_keys = approx_hot_keys(spark, folder).collect()
    for foreign_key in SKEW_PRONE_KEYS:
        table, column = foreign_key.split(".")
        count_query = f"SELECT {column}, count(*) FROM {table} WHERE {column} IS NOT NULL GROUP BY 1"
        exact = dict(map(dict.values, run_duckdb_query(folder, count_query)))
        non_null_count = sum(exact.values())
        estimates = {row.key_value: row for row in hot_keys if row.link == foreign_key}
        assert estimates.keys() >= {
            value for value, count in exact.items() if count >= 0.01 * non_null_count
        }
        for value, row in estimates.items():
            assert exact[value] >= 0.005 * non_null_count
            assert abs(row.estimated_rows - exact[value]) <= 0.0025 * non_null_count
            assert row.filled_rows == non_null_count


def test_frequent_values_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    values = spark.range(600_000).selectExpr(
        "CASE WHEN id % 100 = 1 THEN -1 WHEN id % 250 = 2 THEN -2"
        " WHEN id % 10 > 6 THEN -3 ELSE id END AS value",
        "'ids' AS link",
    )
    estimates = {
        row.key_value: row.estimated_rows
        for row in estimate_frequent_values(values, 0.0075).collect()
    }
    assert estimates.keys() == {-1, -3}
    assert abs(estimates[-1] - 6000) <= 1500
    assert abs(estimates[-3] - 180_000) <= 1500
