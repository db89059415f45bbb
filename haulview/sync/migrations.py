"""Schema migrations that add columns to a target and backfill them for all existing rows."""

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from haulview import defaults
from haulview.functions.fingerprint import row_hash
from haulview.functions.times import TimeWindow
from haulview.operators.changes import DELETED_AT, ROW_HASH, TargetLayout
from haulview.operators.joins import Lookup, join_rollups, enrich, keep_columns
from haulview.operators.scoping import KeyScope
from haulview.plans.rollups import build_site_lists
from haulview.sources.files import Folder
from haulview.sources.schemas import REQUESTS, TEXT, table_schema
from haulview.sources.scratch import Workspace
from haulview.sources.tables import Source, Tables, open_source, get_requests_in_window
from haulview.sync.cycle import run_cycle
from haulview.sync.layouts import REQUEST_LAYOUT
from haulview.sync.maintenance import adopted_target
from haulview.sync.runs import Run
from haulview.sync.targets import ParquetTarget

log = logging.getLogger(__name__)

MIGRATED_VIEW = "requests_with_sites"

_SITE_COLUMNS = {"planta_origen": TEXT, "planta_destino": TEXT}
_LAYOUT_WITH_SITES = replace(
    REQUEST_LAYOUT, columns=table_schema(REQUESTS, **_SITE_COLUMNS)
)


@dataclass(frozen=True)
class Migration:
    """A target schema version. ``fill`` adds its new columns to rows of the previous version."""

    name: str
    layout: TargetLayout
    fill: Callable[[Tables, DataFrame], DataFrame]


def with_sites(tables: Tables, requests: DataFrame) -> DataFrame:
    """Add the loading and unloading site names from each request's booking."""
    (scope,) = KeyScope.measure(requests, "booking_id")
    addresses = scope.prefilter(tables["booking_addresses"], "booking_id")
    sites = build_site_lists(addresses, tables["addresses"])
    bookings = join_rollups(
        scope.prefilter(tables["bookings"], "id"), "id", "booking_id", sites
    )
    return enrich(
        requests,
        keep_columns(*requests.columns),
        Lookup(bookings, "booking_id", keep_columns(*_SITE_COLUMNS)),
    )


# Schema migrations for the requests replica, oldest first.
REQUEST_MIGRATIONS = (Migration("002-sites", _LAYOUT_WITH_SITES, with_sites),)


def migrate(
    target: ParquetTarget,
    migrations: Sequence[Migration],
    tables: Tables,
    view_name: str | None,
) -> ParquetTarget:
    """Apply pending migrations and return the target with its latest layout.

    Pass ``target`` with its initial layout. All rows, including tombstones, gain the new columns
    and keep their other values and timestamps. Row hashes are recomputed to include the new
    columns, so the migration triggers no updates in the next cycle. An interrupted migration is
    reapplied on the next call.
    """
    migration_log = Folder(target.spark, f"{target.name}/migrations")
    for migration in migrations:
        migrated = ParquetTarget(target.spark, target.name, migration.layout)
        if not migration_log.has(marker_file := f"{migration.name}.json"):
            target.prepare()
            backfilled = migration.fill(tables, target.read())
            columns = migration.layout.columns
            migrated.table.replace_days(
                backfilled.withColumn(ROW_HASH, row_hash(columns))
            )
            migration_log.write_text(
                marker_file, json.dumps({"applied_at": datetime.now().isoformat()})
            )
            log.info("%s is now at version %s", target.name, migration.name)
        target = migrated
    return ParquetTarget(target.spark, target.name, target.layout, view_name)


def sync_migrated_requests(
    spark: SparkSession,
    source: Source,
    target_dir: str,
    clock: datetime,
    window_days: int,
    view_name: str | None = MIGRATED_VIEW,
) -> tuple[ParquetTarget, Run]:
    """Migrate a requests replica to the latest schema version, then run one sync cycle."""
    tables = open_source(spark, source)
    window = TimeWindow.trailing(clock, window_days)
    initial_target = ParquetTarget(spark, target_dir, REQUEST_LAYOUT)
    target = migrate(initial_target, REQUEST_MIGRATIONS, tables, view_name)
    with Workspace(spark) as workspace:

        def extract() -> DataFrame:
            requests = workspace.materialize(get_requests_in_window(tables, window))
            for migration in REQUEST_MIGRATIONS:
                requests = migration.fill(tables, requests)
            return requests

        return target, run_cycle(target, extract, clock, window)


def migrate_target_schema(
    spark: SparkSession,
    source: Source,
    target_dir: str | None = None,
    clock: datetime = defaults.CLOCK,
    window_days: int = defaults.WINDOW_DAYS,
) -> DataFrame:
    """Migrate a copy of ``stored_requests``, sync it once, and return it with the new columns."""
    tables = open_source(spark, source)
    replica = adopted_target(spark, tables, target_dir)
    target, _ = sync_migrated_requests(spark, tables, replica.name, clock, window_days)
    base_columns = ("id", "created_at", "booking_id", "requeststatus_id", "freight")
    return target.read().select(
        *base_columns, *_SITE_COLUMNS, DELETED_AT, "synced_at", "surrogate_id"
    )
