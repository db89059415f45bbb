"""Command-line interface. An external scheduler, such as cron, runs ``sync`` every 15 minutes."""

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from haulview import defaults
from haulview.audits.target import verify_release, with_target
from haulview.exports import EXPORTS, compute_export
from haulview.functions.json_text import LOSSLESS_JSON_OPTIONS
from haulview.functions.times import TimeWindow
from haulview.plans.privacy import ExportSettings, write_pseudonymized
from haulview.plans.snapshot import write_report
from haulview.session import build_session
from haulview.sources.jdbc import Database, JdbcTables
from haulview.sources.schemas import DELIVERIES, REQUEST_POLLS, REQUESTS, STATUS_EVENTS
from haulview.sources.tables import Tables, open_source
from haulview.streaming import feeds, matching, traffic
from haulview.streaming.queries import StreamSettings
from haulview.streaming.refresh import start_refresh
from haulview.streaming.replay import LandingFolder
from haulview.sync.backfill import SLICE_LENGTH, backfill
from haulview.sync.database import (
    SOURCE_SETTINGS,
    TARGET_SETTINGS,
    WIDE_TABLE,
    DatabaseTarget,
    copy_requests,
    publish_wide_rows,
)
from haulview.sync.layouts import POLL_LAYOUT, REQUEST_LAYOUT, WIDE_LAYOUT
from haulview.sync.migrations import MIGRATED_VIEW, sync_migrated_requests
from haulview.sync.polls import get_poll_times, quarantine_invalid_rows
from haulview.sync.schedule import get_due_run_times, sync_polls
from haulview.sync.targets import ParquetTarget, Target
from haulview.sync.wide import LIVE_VIEW, sync_wide_rows, wide_target

Options = argparse.Namespace
Command = Callable[[SparkSession, Options], StreamingQuery | int | None]

# Pass this instead of a directory to use the database configured by SOURCE_DB_* or TARGET_DB_*.
DATABASE_SOURCE = "database"

SECRET_ENV_VAR = "EXPORT_SECRET"

_OPTIONS = {
    "source": {
        "required": True,
        "help": f"folder with the source tables, or '{DATABASE_SOURCE}'",
    },
    "target": {
        "required": True,
        "help": f"folder to keep current, or a wide '{DATABASE_SOURCE}'",
    },
    "history": {
        "help": "source tables to find the busiest requests in (default: the inboxes)"
    },
    "output": {"required": True, "help": "folder to write; it must not exist"},
    "events": {"required": True, "help": "folder in which event files arrive"},
    "polls": {"required": True, "help": "folder in which polls arrive"},
    "deliveries": {
        "required": True,
        "help": "folder in which delivery confirmations arrive",
    },
    "view": {
        "default": LIVE_VIEW,
        "help": "[SCHEMA.]NAME of the view of a folder's live rows",
    },
    "checkpoint": {"required": True, "help": "folder for the stream's progress"},
    "run-log": {
        "help": "a folder for this target's run log; required if it is a database"
    },
    "start": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "first time included",
    },
    "end": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "first time excluded",
    },
    "clock": {
        "type": datetime.fromisoformat,
        "help": "local time to work with (default: now)",
    },
    "window-days": {
        "type": int,
        "default": defaults.WINDOW_DAYS,
        "help": "length of the window",
    },
    "slice-days": {
        "type": int,
        "default": SLICE_LENGTH.days,
        "help": "length of a slice",
    },
    "history-days": {
        "type": int,
        "default": 45,
        "help": "days that daily reports go back",
    },
    "every-seconds": {
        "type": float,
        "help": "keep running (default: catch up and stop)",
    },
    "format": {"choices": ["parquet", "json"], "default": "parquet"},
    "redo": {"action": "store_true", "help": "also sync the slices that are finished"},
    "plain": {
        "action": "store_true",
        "help": "copy requests as they are, not as wide rows",
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("haulview").setLevel(logging.INFO)
    result = options.command(build_session(), options)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
        return 0
    return result or 0


def _load_source(spark: SparkSession, source: str) -> Tables:
    if source == DATABASE_SOURCE:
        return JdbcTables(spark, Database.from_settings(os.environ, SOURCE_SETTINGS))
    return open_source(spark, source)


def _open_wide_target(spark: SparkSession, options: Options) -> Target:
    if options.target == DATABASE_SOURCE:
        target_db = Database.from_settings(os.environ, TARGET_SETTINGS)
        return DatabaseTarget(
            spark, target_db, WIDE_TABLE, WIDE_LAYOUT, _get_run_log_path(options)
        )
    return wide_target(spark, options.target, options.view)


def _get_run_log_path(options: Options) -> str:
    if not options.run_log:
        raise ValueError("missing option: a database target needs --run-log")
    return options.run_log


def _sync(spark: SparkSession, options: Options) -> None:
    """Run one sync cycle into the wide table."""
    source = _load_source(spark, options.source)
    target = _open_wide_target(spark, options)
    sync_wide_rows(source, target, options.clock, options.window_days)


def _sync_database(spark: SparkSession, options: Options) -> None:
    """Run one sync cycle between the databases configured by SOURCE_DB_* and TARGET_DB_*."""
    sync_fn = copy_requests if options.plain else publish_wide_rows
    sync_fn(
        spark,
        os.environ,
        options.clock,
        options.window_days,
        _get_run_log_path(options),
    )


def _sync_copy(spark: SparkSession, options: Options) -> None:
    """Migrate a plain copy of the requests table to the latest version, then run one sync cycle."""
    source = _load_source(spark, options.source)
    sync_migrated_requests(
        spark, source, options.target, options.clock, options.window_days, options.view
    )


def _backfill(spark: SparkSession, options: Options) -> None:
    """Backfill historical requests into the wide table, skipping completed slices."""
    window = TimeWindow(options.start, options.end)
    slice_length = timedelta(days=options.slice_days)
    source = _load_source(spark, options.source)
    target = _open_wide_target(spark, options)
    backfill(source, target, window, slice_length, options.clock, redo=options.redo)


def _sync_polls(spark: SparkSession, options: Options) -> int:
    """Run one sync cycle per unprocessed poll; exit with status 1 if the latest is still pending."""
    polls_df = _load_source(spark, options.source)["request_polls"]
    target = ParquetTarget(spark, options.target, REQUEST_LAYOUT)
    sync_polls(polls_df, target, options.window_days)
    return 1 if get_due_run_times(target, get_poll_times(polls_df)) else 0


def _stream_refresh(spark: SparkSession, options: Options) -> StreamingQuery:
    """Rebuild the wide rows of requests as their events arrive."""
    source = _load_source(spark, options.source)
    target = _open_wide_target(spark, options)
    events = LandingFolder(spark, options.events, STATUS_EVENTS)
    return start_refresh(
        events, source, target, _build_stream_settings(options), options.window_days
    )


def _stream_upsert(spark: SparkSession, options: Options) -> StreamingQuery:
    """Upsert the latest polled state of each request."""
    polls_df = LandingFolder(spark, options.polls, REQUEST_POLLS).stream()
    target = ParquetTarget(spark, options.target, POLL_LAYOUT)
    return feeds.start_upsert(polls_df, target, _build_stream_settings(options))


def _stream_changes(spark: SparkSession, options: Options) -> StreamingQuery:
    """Deduplicate polled request states and append them to a change feed."""
    states_df = LandingFolder(spark, options.polls, REQUESTS).stream()
    return feeds.start_change_feed(
        states_df, options.target, _build_stream_settings(options)
    )


def _stream_counts(spark: SparkSession, options: Options) -> StreamingQuery:
    """Maintain event counts per status and 15-minute window."""
    events_df = LandingFolder(spark, options.events, STATUS_EVENTS).stream()
    table = traffic.status_counts_table(spark, options.target)
    return traffic.start_status_counts(
        events_df, table, _build_stream_settings(options)
    )


def _stream_open(spark: SparkSession, options: Options) -> StreamingQuery:
    """Track the latest event for each open request."""
    events_df = LandingFolder(spark, options.events, STATUS_EVENTS).stream()
    table = traffic.open_requests_table(spark, options.target)
    return traffic.start_open_requests(
        events_df, table, _build_stream_settings(options)
    )


def _stream_pairs(spark: SparkSession, options: Options) -> StreamingQuery:
    """Join completed loading events to their deliveries and append each pair once."""
    events = LandingFolder(spark, options.events, STATUS_EVENTS)
    deliveries = LandingFolder(spark, options.deliveries, DELIVERIES)
    received = {
        "status_events": events.received(),
        "comply_destinations": deliveries.received(),
    }
    history = _load_source(spark, options.history) if options.history else received
    hot_keys = matching.find_hot_requests(
        history["status_events"], history["comply_destinations"]
    )
    streams = (events.stream(), deliveries.stream())
    return matching.start_delivery_matching(
        *streams, options.target, _build_stream_settings(options), hot_keys
    )


def _build_stream_settings(options: Options) -> StreamSettings:
    trigger_interval = (
        timedelta(seconds=options.every_seconds) if options.every_seconds else None
    )
    return StreamSettings(options.checkpoint, trigger_interval)


def _verify(spark: SparkSession, options: Options) -> int:
    """Validate the wide table against the source; exit with status 1 on failure."""
    tables = with_target(
        _load_source(spark, options.source), _open_wide_target(spark, options)
    )
    result_df = verify_release(
        spark, tables, options.output, options.clock, options.window_days
    )
    return 0 if result_df.first().passed else 1


def _report(spark: SparkSession, options: Options) -> None:
    """Write the analyst report: recent and future-dated wide rows, newest first."""
    source = _load_source(spark, options.source)
    write_report(spark, source, options.output, options.clock, options.window_days)


def _pseudonymize(spark: SparkSession, options: Options) -> None:
    """Write pseudonymized wide rows for the window, using EXPORT_SECRET as the key."""
    window = TimeWindow.trailing(options.clock, options.window_days)
    secret = os.getenv(SECRET_ENV_VAR)
    source = _load_source(spark, options.source)
    write_pseudonymized(spark, ExportSettings(source, options.output, window, secret))


def _quarantine(spark: SparkSession, options: Options) -> None:
    """Split polled rows into accepted and quarantined sets."""
    quarantine_invalid_rows(spark, _load_source(spark, options.source), options.output)


def _export(spark: SparkSession, options: Options) -> None:
    """Write the result of an extract, audit, report or model."""
    start = options.clock - timedelta(days=options.history_days)
    source = _load_source(spark, options.source)
    result_df = compute_export(
        spark, options.job, source, options.clock, options.window_days, start
    )
    result_df.write.format(options.format).options(**LOSSLESS_JSON_OPTIONS).save(
        options.output
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="haulview", description="Reporting tables for freight."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
        subparser.set_defaults(command=command, clock=datetime.now())
        return subparser

    time_opts = ("clock", "window-days")
    wide_opts = ("source", "target", "view", "run-log")
    add_command("sync", _sync, *wide_opts, *time_opts)
    add_command("sync-database", _sync_database, "run-log", "plain", *time_opts)
    copy_parser = add_command(
        "sync-copy", _sync_copy, "source", "target", "view", *time_opts
    )
    copy_parser.set_defaults(view=MIGRATED_VIEW)
    add_command(
        "backfill", _backfill, *wide_opts, "start", "end", "slice-days", "redo", "clock"
    )
    add_command("sync-polls", _sync_polls, "source", "target", "window-days")
    query_opts = ("checkpoint", "every-seconds")
    stream_opts = ("target", *query_opts)
    add_command(
        "stream-refresh",
        _stream_refresh,
        "events",
        *wide_opts,
        *query_opts,
        "window-days",
    )
    add_command("stream-upsert", _stream_upsert, "polls", *stream_opts)
    add_command("stream-changes", _stream_changes, "polls", *stream_opts)
    add_command("stream-counts", _stream_counts, "events", *stream_opts)
    add_command("stream-open", _stream_open, "events", *stream_opts)
    add_command(
        "stream-pairs", _stream_pairs, "events", "deliveries", "history", *stream_opts
    )
    add_command(
        "verify", _verify, "source", "target", "run-log", "output", *time_opts
    ).set_defaults(view=None)
    add_command("report", _report, "source", "output", *time_opts)
    add_command("pseudonymize", _pseudonymize, "source", "output", *time_opts)
    add_command("quarantine", _quarantine, "source", "output")
    export_parser = add_command(
        "export", _export, "source", "output", "format", "history-days", *time_opts
    )
    export_parser.add_argument(
        "job", choices=EXPORTS, metavar="JOB", help=", ".join(EXPORTS)
    )
    return parser
