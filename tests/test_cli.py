"""End-to-end tests for the CLI commands, including sequential runs against one target."""

import json

import pytest

from haulview.cli import main
from haulview.sources.tables import open_source
from tests.scenario import build_four_request_scenario
from tests.support import ago, write_source_tables

CLOCK_ARG = "--clock=2026-01-15T12:00"


@pytest.fixture
def source(spark, tmp_path):
    return f"--source={write_source_tables(tmp_path / 'source', **build_four_request_scenario())}"


def test_sync_backfill_and_verify(spark, source, tmp_path):
    target = f"--target={tmp_path / 'target'}"
    assert main(["sync", source, target, CLOCK_ARG, "--window-days=2"]) == 0
    other_session = spark.newSession()
    assert other_session.table("live_requests").count() == 2
    date_range = ["--start=2026-01-10", "--end=2026-01-13"]
    assert (
        main(
            ["backfill", source, target, CLOCK_ARG, *date_range, "--view=default.wide"]
        )
        == 0
    )
    assert other_session.table("live_requests").count() == 4
    assert other_session.table("default.wide").count() == 4

    assert (
        main(["verify", source, target, CLOCK_ARG, f"--output={tmp_path / 'fresh'}"])
        == 0
    )
    later_clock_arg = "--clock=2026-01-15T13:00"
    assert (
        main(
            [
                "verify",
                source,
                target,
                later_clock_arg,
                f"--output={tmp_path / 'stale'}",
            ]
        )
        == 1
    )


def test_export_respects_clock_and_window_options(source, tmp_path):
    output = tmp_path / "trails"
    options = [
        f"--output={output}",
        "--format=json",
        "--clock=2026-01-13",
        "--window-days=1",
    ]
    assert main(["export", "request_status_trail", source, *options]) == 0
    (line,) = [
        line for part in output.glob("*.json") for line in part.read_text().splitlines()
    ]
    assert json.loads(line)["novedad"] == "Creado -> Fin de Cargue"


@pytest.mark.parametrize(
    ("command", "inboxes", "rows_in", "row_count"),
    [
        ("stream-upsert", ["polls"], "rows", 4),
        ("stream-changes", ["polls"], "", 4),
        ("stream-counts", ["events"], "rows", 7),
        ("stream-open", ["events"], "rows", 4),
        ("stream-pairs", ["events", "deliveries"], "", 2),
    ],
)
def test_stream_processes_available_data_and_stops(
    spark, tmp_path, command, inboxes, rows_in, row_count
):
    scenario = build_four_request_scenario()
    polls = [
        row | {"polled_at": ago(hours=h)}
        for row in scenario["requests"]
        for h in (0, 1)
    ]
    tables = open_source(
        spark, write_source_tables(tmp_path / "source", **scenario, request_polls=polls)
    )
    table_by_input = {
        "polls": "request_polls",
        "events": "status_events",
        "deliveries": "comply_destinations",
    }
    for input_name in inboxes:
        tables[table_by_input[input_name]].write.parquet(str(tmp_path / input_name))

    path_args = [
        f"--{name}={tmp_path / name}" for name in (*inboxes, "target", "checkpoint")
    ]
    assert main([command, *path_args]) == 0
    assert spark.read.parquet(str(tmp_path / "target" / rows_in)).count() == row_count


def test_sync_polls_fails_until_latest_poll_is_applied(spark, tmp_path):
    def run_sync_polls(*ids):
        polls = [{"id": n, "created_at": ago(days=1), "polled_at": ago()} for n in ids]
        folder = write_source_tables(tmp_path / "source", request_polls=polls)
        return main(
            ["sync-polls", f"--source={folder}", f"--target={tmp_path / 'target'}"]
        )

    assert run_sync_polls(1, None) == 1
    assert run_sync_polls(1, 2) == 0


def test_missing_required_option_exits_with_error(capsys):
    with pytest.raises(SystemExit):
        main(["sync", "--source=tables"])
    assert "--target" in capsys.readouterr().err
