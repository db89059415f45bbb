"""Boundary tests for audits and reports, with rows at each threshold and one microsecond past it."""

from datetime import datetime, timedelta

import pytest

from haulview.audits.contents import table_activity
from haulview.audits.events import window_length_coverage
from haulview.audits.run_log import run_health_alerts, sync_outages
from haulview.audits.target import verify_release, target_freshness
from haulview.reports.finance import open_settlement_balances
from haulview.reports.process import daily_status_backlog
from tests.scenario import table
from tests.support import ago, write_source_tables

ONE_MICROSECOND = timedelta(microseconds=1)
RUN_COLUMNS = "target_name started_at finished_at success"


def test_alerts_trigger_above_twenty_minute_and_84_second_thresholds(spark, tmp_path):
    cutoff = ago(minutes=20)
    runs = table(
        RUN_COLUMNS,
        ("at every limit", cutoff, cutoff, True),
        ("silent", cutoff - ONE_MICROSECOND, cutoff - ONE_MICROSECOND, True),
        ("84 seconds", ago(seconds=84), ago(), True),
        ("slow", ago(seconds=84) - ONE_MICROSECOND, ago(), True),
        ("still running", ago(minutes=5), ago() + ONE_MICROSECOND, True),
        ("not yet begun", ago(), ago(), True),
    )
    alerts = run_health_alerts(spark, write_source_tables(tmp_path, sync_runs=runs))
    assert sorted(
        alerts.select("target_name", "down", "stalled", "slow").collect()
    ) == [
        ("84 seconds", False, False, False),
        ("at every limit", False, False, False),
        ("silent", True, True, False),
        ("slow", False, False, True),
        ("still running", False, True, False),
    ]


def test_outage_exceeds_twenty_minutes_and_has_inclusive_start(spark, tmp_path):
    start = ago(minutes=40) - ONE_MICROSECOND
    end = ago(minutes=20)
    runs = table(
        RUN_COLUMNS,
        ("t", ago(hours=3), start - timedelta(minutes=20), True),
        ("t", ago(hours=2), start, True),
        ("t", ago(hours=1), end, True),
        *(
            ("t", started_at, None, None)
            for started_at in (
                start - ONE_MICROSECOND,
                start,
                end - ONE_MICROSECOND,
                end,
            )
        ),
    )
    outages = sync_outages(spark, write_source_tables(tmp_path, sync_runs=runs))
    assert outages.collect() == [("t", start, end, 1200.000001, False, 2)]


@pytest.mark.parametrize(
    ("source_rows", "synced_at", "passed"),
    [
        (1, ago(minutes=20), True),
        (11, ago(minutes=20), True),
        (0, ago(), False),
        (12, ago(), False),
        (6, ago(minutes=20) - ONE_MICROSECOND, False),
    ],
)
def test_verify_release_tolerates_five_row_difference_and_twenty_minute_lag(
    spark, tmp_path, source_rows, synced_at, passed
):
    rows = [{"id": n, "created_at": ago(days=7)} for n in range(12)]
    out_of_window = table(
        "id created_at", (98, ago()), (99, ago(days=7) - ONE_MICROSECOND)
    )
    target_rows = [row | {"synced_at": synced_at} for row in rows[:6]]
    folder = write_source_tables(
        tmp_path,
        requests=rows[:source_rows] + out_of_window,
        stored_requests=target_rows,
    )
    result = verify_release(spark, folder).first()
    assert (result.difference, result.passed) == (6 - source_rows, passed)


def test_carrier_is_stale_after_twenty_minutes(spark, tmp_path):
    cutoff = ago(minutes=20)
    target_rows = table(
        "transport_company_id synced_at", (1, cutoff), (2, cutoff - ONE_MICROSECOND)
    )
    carriers = target_freshness(
        spark, write_source_tables(tmp_path, stored_requests=target_rows)
    )
    assert sorted(carriers.select("lag_seconds", "stale").collect()) == [
        (1200.0, False),
        (1200.000001, True),
    ]


def test_balances_change_aging_bucket_after_seven_and_thirty_days(spark, tmp_path):
    timestamps = [
        ago(days=-1),
        ago(days=7),
        ago(days=7) - ONE_MICROSECOND,
        ago(days=30),
        ago(days=30) - ONE_MICROSECOND,
    ]
    folder = write_source_tables(
        tmp_path,
        requests=table("id created_at", *enumerate(timestamps)),
        liquidations=table("id request_id balance", *((n, n, 10**n) for n in range(5))),
    )
    balances = open_settlement_balances(spark, folder).select(
        "due_recent", "due_month", "due_older"
    )
    assert balances.collect() == [(11, 1100, 10_000)]


def test_thirty_day_window_includes_start_and_excludes_reference_time(spark, tmp_path):
    timestamps = [
        ago(days=30) - ONE_MICROSECOND,
        ago(days=30),
        ago() - ONE_MICROSECOND,
        ago(),
        None,
    ]
    folder = write_source_tables(
        tmp_path, bookings=table("id created_at", *enumerate(timestamps))
    )
    activity = table_activity(spark, folder).where("table_name = 'bookings'")
    assert activity.collect() == [("bookings", 5, 2, 1, 1, ago(), False)]


def test_events_are_missed_only_when_delay_exceeds_window_length(spark, tmp_path):
    timestamps = [
        ago(days=23),
        ago(days=23) + ONE_MICROSECOND,
        ago(),
        ago() + ONE_MICROSECOND,
    ]
    folder = write_source_tables(
        tmp_path,
        requests=[{"id": 1, "created_at": ago(days=30)}],
        status_events=[
            {"id": n, "request_id": 1, "created_at": ts}
            for n, ts in enumerate(timestamps)
        ],
    )
    coverage = window_length_coverage(spark, folder)
    assert sorted(
        coverage.select("window_days", "missed_events", "window_requests").collect()
    ) == [(1, 4, 0), (3, 4, 0), (7, 3, 0), (14, 2, 0), (30, 1, 1)]


def test_request_is_idle_after_48_hours_and_midnight_belongs_to_next_day(
    spark, tmp_path
):
    midnight = datetime(2026, 1, 15)
    two_days = timedelta(hours=48)
    timestamps = [
        midnight - two_days - ONE_MICROSECOND,
        midnight - two_days,
        midnight - ONE_MICROSECOND,
        midnight,
    ]
    events = ((n, n, n, ts) for n, ts in enumerate(timestamps))
    folder = write_source_tables(
        tmp_path,
        requests=[{"id": n} for n in range(4)],
        status_events=table("id request_id requeststatus_id created_at", *events),
    )
    last_day = daily_status_backlog(spark, folder).where("backlog_day = '2026-01-14'")
    assert sorted(last_day.drop("backlog_day").collect()) == [
        (0, 1, 1),
        (1, 1, 0),
        (2, 1, 0),
    ]
