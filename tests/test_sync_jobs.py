"""End-to-end sync job tests: the wide-table sync cycle, scheduling and backfill."""

import re
from datetime import timedelta

import pytest

from haulview.audits.run_log import outcome_totals
from haulview.defaults import CLOCK, WINDOW
from haulview.functions.times import TimeWindow
from haulview.plain_sql import load_job_statement
from haulview.plans.schema import CREATED_AT, KEY, SNAPSHOT
from haulview.plans.snapshot import request_snapshot
from haulview.sync.backfill import backfill
from haulview.sync.consumers import current_view
from haulview.sync.polls import quarantine_invalid_rows
from haulview.sync.wide import (
    LIVE_VIEW,
    SyncSettings,
    initial_sync,
    sync_cycle,
    wide_target,
)
from tests.awkward import generate_edge_case_tables
from tests.notes import LATER, LATEST
from tests.scenario import build_four_request_scenario
from tests.support import (
    ago,
    assert_same_rows,
    collect_rows_by_key,
    frame,
    collect_rows,
    run_duckdb_query,
    write_source_tables,
)


def pop_audit_columns(rows):
    """Validate the job-generated ``id`` and ``row_hash`` columns and remove them in place."""
    ids = {row.pop("id") for row in rows}
    hashes = {row.pop("row_hash") for row in rows}
    assert len(ids) == len(hashes) == len(rows)
    assert all(row_id > 0 for row_id in ids)
    assert all(re.fullmatch("[0-9a-f]{32}", digest) for digest in hashes)
    return rows


def test_initial_sync_publishes_123_columns(spark, folder):
    rows = pop_audit_columns(collect_rows(initial_sync(spark, folder)))
    assert_same_rows(rows, run_duckdb_query(folder, load_job_statement(initial_sync)))
    assert spark.table(LIVE_VIEW).columns == [
        "id",
        *SNAPSHOT.names,
        "row_hash",
        "deleted_at",
        "sincronizado_at",
    ]


def test_current_view_is_visible_to_other_sessions(spark, awkward_folder):
    expected = collect_rows(current_view(spark, awkward_folder, "published"))
    assert_same_rows(collect_rows(spark.newSession().table("published")), expected)


def test_sync_cycle_matches_snapshot_diff(spark, tmp_path):
    current_tables = generate_edge_case_tables(seed=2)
    polled_at = ago(hours=1)
    unchanged_request = {"id": 998, "created_at": ago(days=1)}
    aged_out_request = {"id": 999, "created_at": ago(days=7, minutes=30)}
    current_tables["requests"] += [unchanged_request, aged_out_request]
    current_tables["request_polls"] += [
        row | {"polled_at": polled_at} for row in (unchanged_request, aged_out_request)
    ]
    polled_requests = {
        row["id"]: dict(row)
        for row in current_tables["request_polls"]
        if row["polled_at"] == polled_at
    }
    for row in polled_requests.values():
        del row["polled_at"]
    previous_events = [
        event
        for event in current_tables["status_events"]
        if event["created_at"] < polled_at
    ]
    previous_dir = write_source_tables(
        tmp_path / "then",
        **current_tables
        | {"requests": [*polled_requests.values()], "status_events": previous_events}
    )
    current_dir = write_source_tables(tmp_path / "now", **current_tables)

    old_rows = collect_rows_by_key(
        request_snapshot(spark, previous_dir, TimeWindow.trailing(polled_at, 7)), KEY
    )
    new_rows = collect_rows_by_key(request_snapshot(spark, current_dir), KEY)
    expected = []
    for key, row in (old_rows | new_rows).items():
        if key in new_rows:
            outcome = (
                "inserted"
                if key not in old_rows
                else "skipped" if row == old_rows[key] else "updated"
            )
        else:
            outcome = "obsolete" if row[CREATED_AT] >= WINDOW.start else "untouched"
        synced_at = CLOCK if outcome in ("inserted", "updated") else polled_at
        deleted_at = CLOCK if outcome == "obsolete" else None
        expected.append(
            (key, outcome, row[CREATED_AT], row["flete"], synced_at, deleted_at)
        )

    actual = pop_audit_columns(collect_rows(sync_cycle(spark, current_dir)))
    assert sorted(tuple(row.values()) for row in actual) == sorted(expected)
    assert len({outcome for _, outcome, *_ in expected}) == 5


@pytest.mark.parametrize("missing", ["source", "target_dir", "clock", "window_days"])
def test_missing_setting_fails_fast(missing):
    valid_settings = {
        "source": "tables",
        "target_dir": "target",
        "clock": CLOCK,
        "window_days": 7,
    }
    with pytest.raises(ValueError, match=missing):
        SyncSettings(**valid_settings | {missing: None})


def test_interrupted_backfill_resumes_and_matches_full_window_snapshot(
    spark, tmp_path, monkeypatch
):
    source_dir = write_source_tables(
        tmp_path / "source", **build_four_request_scenario()
    )
    full_window = TimeWindow(ago(hours=100), ago())
    slice_length = timedelta(hours=27)
    target = wide_target(spark, tmp_path / "target")
    original_commit = target.commit

    def fail_after_two_slices(changes, run):
        if run.window_start > full_window.start + slice_length:
            raise OSError
        original_commit(changes, run)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(target, "commit", fail_after_two_slices)
        backfill(source_dir, target, full_window, slice_length, CLOCK)

    resumed_runs = backfill(
        source_dir, target, full_window, slice_length, LATER, slices_per_extract=1
    )
    assert [run.window_start for run in resumed_runs] == [ago(hours=46), ago(hours=19)]
    assert backfill(source_dir, target, full_window, slice_length, LATEST) == []
    actual_df = target.live().select(*SNAPSHOT.names)
    assert_same_rows(
        collect_rows(actual_df),
        collect_rows(request_snapshot(spark, source_dir, full_window)),
    )


def test_quarantine_keeps_all_rejected_rows_and_counts_violations_per_rule(
    spark, tmp_path
):
    id_pairs = [(1, None), (2, 1), (2, 1), (None, None)]
    source_dir = write_source_tables(
        tmp_path / "source",
        request_polls=[
            {"id": request_id, "vehicle_id": vehicle_id, "polled_at": CLOCK}
            for request_id, vehicle_id in id_pairs
        ],
        vehicles=[{"id": 1, "placa": "ABC 123 XYZ"}],
    )
    quarantine_invalid_rows(spark, source_dir, tmp_path / "out")

    def read_output(relative_path):
        return spark.read.parquet(str(tmp_path / "out" / relative_path))

    assert [row.id for row in read_output("rows/verdict=accepted").collect()] == [1]
    reasons = sorted(
        row.reasons for row in read_output("rows/verdict=quarantined").collect()
    )
    assert reasons == ["null_key"] + ["repeated_key,vehicle_plate_too_long"] * 2
    assert dict(read_output("violations").collect()) == {
        "null_key": 1,
        "repeated_key": 2,
        "vehicle_plate_too_long": 2,
        "trailer_plate_too_long": 0,
    }
