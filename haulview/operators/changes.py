"""Detect changes between an extract and a target table, and derive the target's next state.

| In the extract | Target row | Condition               | Outcome     |
|----------------|------------|-------------------------|-------------|
| yes            | none       |                         | inserted    |
| yes            | any        | target version is newer | skipped     |
| yes            | tombstone  |                         | resurrected |
| yes            | live       | row hashes differ       | updated     |
| yes            | live       | row hashes match        | skipped     |
| no             | live       | created in the window   | obsolete    |
| no             | any        | otherwise               | untouched   |

This module performs no I/O.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from haulview.functions.columns import classify, is_distinct_from, is_true
from haulview.functions.fingerprint import row_hash
from haulview.functions.times import (
    TimeWindow,
    day_of,
    date_literal,
    timestamp_ntz_literal,
)
from haulview.operators.constraints import Constraints, MaxLength, NotNull
from haulview.operators.id_blocks import join_packed
from haulview.operators.joins import find_missing_keys
from haulview.operators.projection import conform_schema, project_columns

ROW_HASH = "row_hash"
DELETED_AT = "deleted_at"
CREATED_DAY = "created_day"

INSERTED = "inserted"
UPDATED = "updated"
RESURRECTED = "resurrected"
SKIPPED = "skipped"
OBSOLETE = "obsolete"
UNTOUCHED = "untouched"

# Outcomes that write an extracted row, and outcomes that replace or soft-delete a target row.
WRITE_OUTCOMES = (INSERTED, UPDATED, RESURRECTED)
AFFECTED_OUTCOMES = (UPDATED, RESURRECTED, OBSOLETE)


@dataclass(frozen=True)
class TargetLayout:
    """A target table's business columns and their roles in a sync.

    ``key`` identifies a row and ``created_at`` assigns it to sync windows. A row whose ``version``
    is older than the stored one is never written. Violations of ``rules`` are reported but do not
    fail the sync. ``sort_by`` and ``point_lookups`` list the columns that readers filter on, and
    ``json_columns`` lists those containing JSON strings.
    """

    columns: StructType
    key: str
    created_at: str
    surrogate_id: str = "surrogate_id"
    synced_at: str = "synced_at"
    version: str | None = None
    rules: Mapping[str, MaxLength | NotNull] = field(default_factory=dict)
    sort_by: tuple[str, ...] = ()
    point_lookups: tuple[str, ...] = ()
    json_columns: tuple[str, ...] = ()

    @property
    def constraints(self) -> Constraints:
        """The constraints used to validate an extract."""
        return Constraints(self.key, self.rules)

    @property
    def stored_schema(self) -> StructType:
        """The business columns plus the four metadata columns maintained by the sync."""
        return StructType(
            [
                StructField(self.surrogate_id, LongType()),
                *self.columns,
                StructField(ROW_HASH, StringType()),
                StructField(DELETED_AT, TimestampNTZType()),
                StructField(self.synced_at, TimestampNTZType()),
            ]
        )


def is_live() -> Column:
    """Return a predicate matching target rows that are not soft-deleted."""
    return F.isnull(DELETED_AT)


def filter_live_rows(target_df: DataFrame) -> DataFrame:
    """Exclude soft-deleted rows. No other filter is applied."""
    return target_df.where(is_live())


def with_row_hash(extract_df: DataFrame, layout: TargetLayout) -> DataFrame:
    """Conform the extract to the layout's business schema and add ``row_hash``."""
    conformed_df = conform_schema(extract_df, layout.columns)
    return conformed_df.withColumn(ROW_HASH, row_hash(layout.columns))


def get_merge_candidates(
    target_df: DataFrame,
    layout: TargetLayout,
    key_range: tuple,
    window: TimeWindow | None,
) -> DataFrame:
    """Return the target rows that an extract may match or make obsolete.

    ``target_df`` must have a ``created_day`` column. The key range and the window are read
    separately so each filter can be pushed down, and the remaining history is never shuffled.
    """
    key_range_df = target_df.where(F.col(layout.key).between(*key_range))
    if window is None:
        return key_range_df
    outside_window_df = key_range_df.where(~is_true(window.contains(layout.created_at)))
    return filter_created_in_window(target_df, layout, window).unionByName(
        outside_window_df
    )


def filter_created_in_window(
    target_df: DataFrame, layout: TargetLayout, window: TimeWindow
) -> DataFrame:
    """Return the target rows created in the window, pruning on ``created_day``."""
    pruned_df = target_df.where(F.col(CREATED_DAY) >= date_literal(window.start.date()))
    if window.end is not None:
        pruned_df = pruned_df.where(
            F.col(CREATED_DAY) <= date_literal(window.end.date())
        )
    return window.filter(pruned_df, layout.created_at)


def classify_rows(
    extract_df: DataFrame,
    target_df: DataFrame,
    layout: TargetLayout,
    window: TimeWindow | None,
) -> DataFrame:
    """Return the ``outcome`` for each key in either input. Both inputs must have ``row_hash``.

    No row is marked obsolete without a ``window``. The result also has the target's surrogate id
    and each side's creation date, as ``stored_day`` and ``new_day``. Only a narrow projection is
    shuffled, regardless of row width.
    """

    def project_side(df: DataFrame, prefix: str, *extra_cols: str) -> DataFrame:
        columns = {
            layout.key: layout.key,
            f"{prefix}_hash": ROW_HASH,
            f"{prefix}_day": day_of(layout.created_at),
            f"{prefix}_version": layout.version or F.lit(0),
        }
        return project_columns(df, columns | {column: column for column in extra_cols})

    existing_df = project_side(
        target_df, "stored", layout.surrogate_id, layout.created_at, DELETED_AT
    )
    joined_df = project_side(extract_df, "new").join(existing_df, layout.key, "full")

    is_missing = F.isnull("new_hash")
    in_window = F.lit(False) if window is None else window.contains(layout.created_at)
    rules = {
        OBSOLETE: is_missing & in_window & is_live(),
        UNTOUCHED: is_missing,
        INSERTED: F.isnull("stored_hash"),
        SKIPPED: F.col("new_version") < F.col("stored_version"),
        RESURRECTED: ~is_live(),
        UPDATED: is_distinct_from("new_hash", "stored_hash"),
    }
    outcome = classify(rules, default=SKIPPED).alias("outcome")
    return joined_df.select(
        layout.key, outcome, layout.surrogate_id, "stored_day", "new_day"
    )


def classify_missing(
    source_keys_df: DataFrame,
    target_df: DataFrame,
    layout: TargetLayout,
    window: TimeWindow,
) -> DataFrame:
    """Mark live rows in the window as obsolete if their key is missing from ``source_keys_df``.

    The output schema matches ``classify_rows``.
    """
    missing_df = find_missing_keys(
        filter_live_rows(filter_created_in_window(target_df, layout, window)),
        source_keys_df,
        layout.key,
    )
    return missing_df.select(
        layout.key,
        F.lit(OBSOLETE).alias("outcome"),
        layout.surrogate_id,
        F.col(CREATED_DAY).alias("stored_day"),
        F.lit(None).cast("date").alias("new_day"),
    )


def build_upsert_rows(
    extract_df: DataFrame,
    surrogate_ids_df: DataFrame,
    layout: TargetLayout,
    sync_time: datetime,
    packed: bool = False,
) -> DataFrame:
    """Return the extracted rows for the keys to upsert, marked live and stamped with ``sync_time``.

    If ``packed`` is set, the keys are joined using ``join_packed``.
    """
    audit_cols = {
        DELETED_AT: F.lit(None),
        layout.synced_at: timestamp_ntz_literal(sync_time),
    }
    upserts_df = _join(
        extract_df, surrogate_ids_df, layout.key, "inner", packed
    ).withColumns(audit_cols)
    return conform_schema(upserts_df, layout.stored_schema)


def build_retained_rows(
    target_df: DataFrame,
    affected_df: DataFrame,
    layout: TargetLayout,
    sync_time: datetime,
    packed: bool = False,
) -> DataFrame:
    """Return the target rows that are not replaced, soft-deleting the obsolete ones.

    ``affected_df`` has the key and ``outcome`` of every target row that changes. Soft-deleted rows
    keep their values and previous sync timestamp. If ``packed`` is set, the keys are joined using
    ``join_packed``.
    """
    flags_df = affected_df.select(
        layout.key, (F.col("outcome") == OBSOLETE).alias("_obsolete")
    )
    is_obsolete = F.col("_obsolete")
    retained_df = _join(target_df, flags_df, layout.key, "left", packed).where(
        is_obsolete.isNull() | is_obsolete
    )
    deleted_at = F.when(is_obsolete, timestamp_ntz_literal(sync_time)).otherwise(
        F.col(DELETED_AT)
    )
    return conform_schema(
        retained_df.withColumn(DELETED_AT, deleted_at), layout.stored_schema
    )


def _join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str, packed: bool
) -> DataFrame:
    return (
        join_packed(df, lookup_df, key, how) if packed else df.join(lookup_df, key, how)
    )
