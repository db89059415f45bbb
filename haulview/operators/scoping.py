"""Filtering child tables by the keys of selected parents before aggregation."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulview.operators.broadcasting import fits_broadcast_threshold, may_need_shuffle
from haulview.operators.id_blocks import (
    semi_join_packed,
    blocks_fit_broadcast,
    estimate_block_count,
    is_integer,
)
from haulview.operators.joins import join_many_to_one, get_row_id_column
from haulview.operators.projection import union_by_name
from haulview.sources.scratch import Store
from haulview.sources.tables import ColumnRange

# Maximum number of ids to broadcast when filtering a wide table during its scan.
MAX_REFERENCED_IDS = 2_000_000

_KEY_BYTES = 8


@dataclass(frozen=True)
class KeyScope:
    """The ids in one column of the selected parents, with their count and range.

    Ids tend to increase over time, so for a time window the range alone lets a Parquet or JDBC scan
    skip most of a child table. If they do not, the range is just less selective. When there are too
    many ids to broadcast individually, they are packed into approximately ``blocks`` rows.
    """

    keys: DataFrame
    count: int
    low: int | None
    high: int | None
    blocks: int | None = None

    @classmethod
    def measure(cls, parents: DataFrame, *columns: str) -> list[KeyScope]:
        """Build one scope per column, computing all statistics in one pass over the parents."""
        aggregates = (
            (F.count(c), F.min(c), F.max(c), estimate_block_count(parents, c))
            for c in columns
        )
        column_stats = parents.agg(*(F.struct(*exprs) for exprs in aggregates)).first()
        return [
            cls(parents.select(c), *stats)
            for c, stats in zip(columns, column_stats, strict=True)
        ]

    def span(self, on: str) -> ColumnRange:
        """Return the range of the foreign key ``on`` that covers these parents' children."""
        return ColumnRange(on, self.low, self.high)

    def in_range(self, children: DataFrame, on: str) -> DataFrame:
        """Filter children to the id range. The predicate is pushed down to the scan."""
        return children.where(F.col(on).between(self.low, self.high))

    def prefilter(self, children: DataFrame, on: str) -> DataFrame:
        """Apply only the filters that need no shuffle. Some out-of-scope rows may remain.

        This is sufficient before a fixed-size aggregate: map-side partial aggregation is cheaper
        than shuffling the rows to filter them.
        """
        in_range = self.in_range(children, on)
        if self._is_small():
            return in_range.join(F.broadcast(self.keys.toDF(on)), on, "left_semi")
        return (
            semi_join_packed(in_range, on, self.keys)
            if self._packs(children, on)
            else in_range
        )

    def restrict(self, children: DataFrame, on: str) -> DataFrame:
        """Return exactly the selected parents' children, regardless of their own timestamps."""
        candidates = self.prefilter(children, on)
        if self._is_small() or self._packs(children, on):
            return candidates
        keys = self.keys.toDF(on).distinct()
        return join_many_to_one(
            candidates, keys, on, "left_semi", get_row_id_column(children)
        )

    def _is_small(self) -> bool:
        return fits_broadcast_threshold(self.keys.sparkSession, self.count * _KEY_BYTES)

    def _packs(self, children: DataFrame, on: str) -> bool:
        can_broadcast = self.blocks is not None and blocks_fit_broadcast(
            self.keys.sparkSession, self.blocks
        )
        return can_broadcast and is_integer(children, on)


def filter_referenced_rows(
    table: DataFrame, store: Store, *foreign_keys: DataFrame
) -> DataFrame:
    """Keep rows whose ``id`` is in any column of ``foreign_keys``, and materialize them for reuse.

    A table that Spark will broadcast anyway is not worth filtering, and is returned unchanged.
    """
    if not may_need_shuffle(table):
        return table
    ids = union_by_name(
        df.select(F.explode(F.array("*")).alias("id")) for df in foreign_keys
    ).distinct()
    (scope,) = KeyScope.measure(ids, "id")
    join_keys = F.broadcast(ids) if scope.count <= MAX_REFERENCED_IDS else ids
    return store(scope.in_range(table, "id").join(join_keys, "id", "left_semi"))


def scope_children(
    children: DataFrame, on: str, parents: DataFrame, parent_key: str = "id"
) -> DataFrame:
    """Return the children whose ``on`` column matches a ``parent_key`` in ``parents``."""
    (scope,) = KeyScope.measure(parents, parent_key)
    return scope.restrict(children, on)


def scope_children_via_bridge(
    children: DataFrame, on: str, bridge: DataFrame, parents: DataFrame, bridge_fk: str
) -> DataFrame:
    """Semi-join children on ``on`` to the bridge rows whose ``id`` is a parent's ``bridge_fk``."""
    return scope_children(
        children, on, scope_children(bridge, "id", parents, bridge_fk), on
    )
