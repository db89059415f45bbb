"""Tests that streaming results are unaffected by arrival order, restarts and replays."""

import json
from datetime import timedelta

import pytest

from haulview.defaults import CLOCK
from haulview.plans.schema import KEY, SNAPSHOT
from haulview.plans.snapshot import request_snapshot
from haulview.session import session_settings
from haulview.sources.files import Folder
from haulview.sources.schemas import DELIVERIES, STATUS_EVENTS
from haulview.streaming import feeds, matching, refresh, traffic
from haulview.streaming.queries import StreamSettings
from haulview.streaming.replay import LandingFolder, Replay
from haulview.streaming.sinks import upsert_rows
from haulview.sync.wide import sync_wide_rows, wide_target
from tests.notes import LATER, NOTES_LAYOUT, make_note
from tests.scenario import build_four_request_scenario
from tests.support import (
    ago,
    assert_same_rows,
    collect_rows_by_key,
    frame,
    collect_rows,
    write_source_tables,
)


@pytest.fixture
def settings(tmp_path):
    return StreamSettings(str(tmp_path / "checkpoint"))


@pytest.fixture
def inbox_for(spark, tmp_path):
    """Return a factory that creates a landing folder and a function to write dict rows to it."""

    def make_inbox(schema, name="inbox"):
        inbox = LandingFolder(spark, str(tmp_path / name), schema)
        return inbox, lambda *rows: inbox.deliver(frame(spark, schema, rows))

    return make_inbox


def delete_last_commit(tmp_path):
    """Simulate a crash just before the last commit, so a restart replays that micro-batch."""
    commits_dir = tmp_path / "checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def event(event_id, request_id, status_id, created_at):
    return {
        "id": event_id,
        "request_id": request_id,
        "requeststatus_id": status_id,
        "created_at": created_at,
    }


def make_delivery(delivery_id, request_id, date_comply):
    flags = {"accomplished": True, "annulled": False}
    return {
        "id": delivery_id,
        "request_id": request_id,
        "date_comply": date_comply,
        **flags,
    }


def test_change_feed_emits_each_state_once(spark, tmp_path, settings, inbox_for):
    inbox, write_batch = inbox_for(NOTES_LAYOUT.columns)
    feed_path = str(tmp_path / "feed")
    for texts in (["a", "a", None], ["A", "", "a", None]):
        write_batch(*(make_note(1, text) for text in texts))
        feeds.start_change_feed(inbox.stream(), feed_path, settings).awaitTermination()
    delete_last_commit(tmp_path)
    feeds.start_change_feed(inbox.stream(), feed_path, settings).awaitTermination()
    emitted = spark.read.parquet(feed_path).orderBy("text").collect()
    assert [row.text for row in emitted] == [None, "", "A", "a"]


def test_late_event_rebuilds_only_affected_request_from_full_history(
    spark, tmp_path, settings, inbox_for
):
    tables = build_four_request_scenario()
    source_dir = write_source_tables(
        tmp_path / "source", **tables | {"status_events": []}
    )
    inbox, write_batch = inbox_for(STATUS_EVENTS)
    target = wide_target(spark, tmp_path / "target")
    first_event, *other_events = tables["status_events"]

    write_batch(*other_events)
    refresh.start_refresh(
        inbox, source_dir, target, settings, clock=lambda: CLOCK
    ).awaitTermination()
    write_batch(first_event)
    refresh.start_refresh(
        inbox, source_dir, target, settings, clock=lambda: LATER
    ).awaitTermination()

    assert [
        run.rows_read for run in target.run_log.read().orderBy("clock").collect()
    ] == [4, 1]
    rows_by_key = collect_rows_by_key(target.live(), KEY)
    assert [
        key for key, row in rows_by_key.items() if row["sincronizado_at"] == LATER
    ] == [2001]
    expected_df = request_snapshot(
        spark, write_source_tables(tmp_path / "complete", **tables)
    )
    assert_same_rows(
        collect_rows(target.live().select(*SNAPSHOT.names)), collect_rows(expected_df)
    )


def test_streamed_event_is_merged_with_source_history(
    spark, tmp_path, settings, inbox_for
):
    tables = build_four_request_scenario()
    source_dir = write_source_tables(tmp_path / "source", **tables)
    target = wide_target(spark, tmp_path / "target", "refreshed")
    sync_wide_rows(source_dir, target, CLOCK, 7)

    inbox, write_batch = inbox_for(STATUS_EVENTS)
    write_batch(tables["status_events"][2], *[event(8, 2001, 15, ago(hours=1))] * 2)
    for _ in range(2):
        refresh.start_refresh(
            inbox, source_dir, target, settings, 7, lambda: LATER
        ).awaitTermination()
        delete_last_commit(tmp_path)

    row = collect_rows_by_key(spark.newSession().table("refreshed"), KEY)[2001]
    assert [entry["evento_id"] for entry in json.loads(row["eventos_detalle"])] == [
        1,
        2,
        3,
        8,
    ]
    assert row["novedad"] == "Creado -> Fin de Cargue -> En transito -> Anulado"
    assert (row["reporto_fin_cargue"], row["fecha_fin_cargue"]) == (True, ago(hours=20))
    assert [
        run.rows_read for run in target.run_log.read().orderBy("clock").collect()
    ] == [4, 1]


@pytest.mark.parametrize("broadcast_bytes", ["64", "-1"], ids=["packed", "shuffled"])
def test_large_batch_merges_histories_only_for_affected_requests(
    spark, broadcast_bytes
):
    source_df = frame(spark, STATUS_EVENTS, [event(n, n, 1, CLOCK) for n in range(20)])
    received_df = frame(
        spark, STATUS_EVENTS, [event(n, n, 2, CLOCK) for n in range(10, 40)] * 2
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}
    ):
        affected_ids_df = spark.range(0, 40, 2)
        history_df = refresh._merge_event_histories(
            {"status_events": source_df}, received_df, affected_ids_df
        )
        actual = history_df.select("request_id", "requeststatus_id").collect()
    assert sorted(actual) == [(n, 1 if n < 20 else 2) for n in range(0, 40, 2)]


def test_status_counts_include_late_events_and_ignore_replay(
    spark, tmp_path, settings, inbox_for
):
    inbox, write_batch = inbox_for(STATUS_EVENTS)
    table = traffic.status_counts_table(spark, tmp_path / "counts")
    for rows in (
        [event(1, 1, None, ago(days=400)), event(2, 1, 7, ago(days=-400))],
        [
            event(3, 1, None, ago(days=400, minutes=-14)),
            event(4, 1, None, ago(days=400, minutes=-15)),
        ],
    ):
        write_batch(*rows)
        traffic.start_status_counts(inbox.stream(), table, settings).awaitTermination()
    delete_last_commit(tmp_path)
    traffic.start_status_counts(inbox.stream(), table, settings).awaitTermination()
    counts_df = (
        table.read().orderBy("period_start").select("period_start", "event_count")
    )
    assert counts_df.collect() == [
        (ago(days=400), 2),
        (ago(days=400, minutes=-15), 1),
        (ago(days=-400), 1),
    ]


def test_running_query_flags_and_clears_stalled_requests(spark, tmp_path, inbox_for):
    inbox, write_batch = inbox_for(STATUS_EVENTS)
    table = traffic.open_requests_table(spark, tmp_path / "open")
    interval_settings = StreamSettings(
        str(tmp_path / "checkpoint"), every=timedelta(milliseconds=200)
    )
    query = traffic.start_open_requests(inbox.stream(), table, interval_settings)

    def get_stalled_ids_after(*events):
        write_batch(*events)
        query.processAllAvailable()
        stalled_df = traffic.find_stalled_requests(table.read(), spark.range(4), CLOCK)
        return sorted(row.request_id for row in stalled_df.collect())

    try:
        assert get_stalled_ids_after(
            *(event(n, n, 10, ago(days=3)) for n in (1, 2, 3, 9))
        ) == [1, 2, 3]
        assert get_stalled_ids_after(
            event(11, 1, 13, ago(days=2)), event(12, 2, 10, ago(hours=24))
        ) == [3]
        assert (
            get_stalled_ids_after(
                event(13, 1, 10, ago(days=5)), event(14, 3, 15, ago(days=3))
            )
            == []
        )
    finally:
        query.stop()


def test_delivery_matching_is_independent_of_arrival_order(
    spark, tmp_path, settings, inbox_for
):
    event_inbox, write_events = inbox_for(STATUS_EVENTS, "events")
    delivery_inbox, write_deliveries = inbox_for(DELIVERIES, "deliveries")
    pairs_path = str(tmp_path / "pairs")

    def run_matching(hot_requests=None):
        streams = (event_inbox.stream(), delivery_inbox.stream())
        matching.start_delivery_matching(
            *streams, pairs_path, settings, hot_requests
        ).awaitTermination()

    run_matching(matching.HotRequests())
    write_events(event(1, 1, 7, ago(days=7)))
    write_deliveries(make_delivery(1, 2, ago()))
    hot_requests = matching.find_hot_requests(
        event_inbox.received(), delivery_inbox.received()
    )
    assert hot_requests.loadings and hot_requests.deliveries
    run_matching(hot_requests)
    write_events(event(2, 2, 7, ago()), event(3, 2, 7, ago(days=7, microseconds=1)))
    write_deliveries(
        make_delivery(2, 1, ago()), make_delivery(3, 1, ago(days=7, microseconds=1))
    )
    run_matching()
    delete_last_commit(tmp_path)
    run_matching()
    pairs_df = spark.read.parquet(pairs_path).select("event_id", "delivery_id")
    assert sorted(pairs_df.collect()) == [(1, 2), (2, 1)]
    assert (
        matching._resolve_hot_requests(
            Folder(spark, settings.checkpoint_dir), matching.HotRequests()
        )
        == hot_requests
    )


def test_request_with_one_percent_of_deliveries_is_salted(spark):
    deliveries_df = spark.range(20_000).selectExpr(
        "id",
        "if(id % 100 = 0, -1, id) AS request_id",
        "true AS accomplished",
        "false AS annulled",
        "TIMESTAMP_NTZ '2026-01-15' AS date_comply",
    )
    hot_keys = matching.find_hot_requests(
        frame(spark, STATUS_EVENTS, []), deliveries_df
    ).deliveries
    salted_df = deliveries_df.select(
        "request_id", hot_keys.one_salt("request_id", "id")
    ).distinct()
    salt_counts_df = salted_df.groupBy("request_id").count().where("count > 1")
    assert salt_counts_df.collect() == [(-1, matching.SALTS)]


def test_upsert_reads_only_affected_day_partitions(spark, tmp_path):
    table = traffic.status_counts_table(spark, tmp_path)
    key_columns = ["period_start", "requeststatus_id"]

    def upsert_counts(event_count, *days_ago):
        rows = [
            {"period_start": ago(days=days), "event_count": event_count}
            for days in days_ago
        ]
        upsert_rows(table, frame(spark, traffic.STATUS_COUNTS, rows), key_columns)

    upsert_counts(1, 1, 2)
    for file in tmp_path.glob("rows/day=2026-01-13/*.parquet"):
        file.write_text("made unreadable for this test")
    upsert_counts(2, 1)
    assert table.read().where("day = '2026-01-14'").select("event_count").collect() == [
        (2,)
    ]


def test_replay_rejects_previously_used_directory(spark, tmp_path):
    (tmp_path / "events").mkdir()
    with pytest.raises(FileExistsError):
        Replay(spark, tmp_path)
