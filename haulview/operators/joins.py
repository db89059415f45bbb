"""Enrichment joins that add columns without row fan-out."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulview.functions.columns import ColumnOrName, quoted
from haulview.operators.broadcasting import broadcast_if_small_inputs, may_need_shuffle
from haulview.operators.projection import project_columns
from haulview.operators.salting import HotKeys, find_hot_keys


def get_row_id_column(df: DataFrame) -> str | None:
    """Return the name of the source table's row id column, or None if ``df`` no longer has it."""
    return "id" if "id" in df.columns else None


def join_many_to_one(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str,
    how: str = "left",
    row_id: str | None = None,
) -> DataFrame:
    """Join ``df`` to a table that is unique on the join key ``on``, which may be heavily skewed.

    If ``row_id`` is given and ``lookup_df`` is not small, ``df`` is eagerly scanned for hot keys,
    whose rows are salted by ``row_id``. Any remaining skew is left to adaptive query execution.
    """
    hot_keys = (
        find_hot_keys(df, on)[on] if row_id and may_need_shuffle(lookup_df) else None
    )
    return _join(df, lookup_df, on, how, hot_keys, row_id)


def _join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str,
    how: str,
    hot_keys: HotKeys | None,
    row_id: str | None,
) -> DataFrame:
    # AQE splits a skewed partition only if both sides are shuffled specifically for this join and
    # no later step relies on its partitioning. Neither holds next to an aggregate on the same key.
    # Joining on greatest(key, key), which equals the key, forces dedicated shuffles for the join.
    condition = f"greatest({quoted(on)}, {quoted(on)}) = greatest(_one_key, _one_key)"
    if hot_keys:
        df = df.withColumn("_salt", hot_keys.one_salt(on, row_id))
        lookup_df = lookup_df.withColumn("_one_salt", hot_keys.every_salt(on))
        condition += " AND _salt = _one_salt"
    joined_df = df.join(
        lookup_df.withColumnRenamed(on, "_one_key"), F.expr(condition), how
    )
    return joined_df.drop("_one_key", "_salt", "_one_salt")


class Lookup:
    """Columns to fetch from ``table`` by joining its ``id`` to the foreign key column ``via``.

    ``columns`` maps output names to columns or expressions of ``table``. ``fields`` holds additional
    mappings, or nested lookups that start from ``table``.
    """

    def __init__(
        self, table: DataFrame, via: str, /, *fields: Field, **columns: ColumnOrName
    ):
        self.table = table
        self.via = via
        self.fields = (*fields, columns)

    def __iter__(self) -> Iterator[str]:
        """Iterate over the output column names in order, like a column mapping."""
        return chain.from_iterable(self.fields)

    def dimension(self, key: str) -> DataFrame:
        """Return the lookup columns, with the table's id renamed to ``key``."""
        return enrich(self.table, {"_id": "id"}, *self.fields).withColumnRenamed(
            "_id", key
        )

    def may_shuffle(self) -> bool:
        """Return whether the table is large enough to warrant hot key detection."""
        return may_need_shuffle(self.table)


class CatalogLookup(Lookup):
    """A lookup against catalog tables, broadcast if they are within the size limit."""

    def dimension(self, key: str) -> DataFrame:
        return broadcast_if_small_inputs(super().dimension(key))

    def may_shuffle(self) -> bool:
        return False


class StructLookup(Lookup):
    """A lookup that returns its columns as a single struct.

    Joins copy rows field by field but copy a struct in one operation, so packing keeps a long
    series of joins cheap regardless of row width.
    """

    def __init__(self, name: str, lookup: Lookup):
        columns = F.expr(f"struct({', '.join(map(quoted, lookup))})")
        super().__init__(lookup.dimension("id"), lookup.via, {name: columns})
        self._lookup = lookup

    def may_shuffle(self) -> bool:
        return self._lookup.may_shuffle()


Field = Lookup | Mapping[str, ColumnOrName]


def keep_columns(*names: str) -> dict[str, str]:
    """Return a field mapping that passes the named columns through unchanged."""
    return {name: name for name in names}


def enrich(df: DataFrame, *fields: Field) -> DataFrame:
    """Select fields from ``df`` and its lookup tables, returning exactly one row per input row.

    Multiple lookups form a star join, nested lookups form a chain, and a table may play several
    roles. A null or unmatched foreign key nulls only the columns fetched through it. Chains are
    resolved on the dimension side first, so ``df`` is joined once per lookup regardless of depth.
    If ``df`` has an ``id`` column, hot keys are salted as in ``join_many_to_one``.
    """
    base_cols: dict[str, ColumnOrName] = {}
    lookups: dict[str, Lookup] = {}
    for field in fields:
        if isinstance(field, Lookup):
            lookups[f"_via_{len(lookups)}"] = field
        else:
            base_cols.update(field)

    hot_keys_by_col = _find_hot_keys(df, lookups.values())
    if hot_keys_by_col:
        base_cols["_row_id"] = "id"
    result_df = project_columns(
        df, base_cols | {join_key: lookup.via for join_key, lookup in lookups.items()}
    )
    if not lookups:
        return result_df
    for join_key, lookup in lookups.items():
        hot_keys = hot_keys_by_col.get(lookup.via)
        result_df = _join(
            result_df, lookup.dimension(join_key), join_key, "left", hot_keys, "_row_id"
        )
    return result_df.selectExpr(*map(quoted, chain.from_iterable(fields)))


def resolve_lookups_separately(
    df: DataFrame, key: str, *lookups: Lookup
) -> list[DataFrame]:
    """Return one DataFrame per lookup, with its columns and each row's ``id`` renamed to ``key``.

    In a series of shuffle joins, every later join reshuffles the columns added so far. Resolving
    lookups separately and combining them with ``join_rollups`` shuffles each column only once.
    ``df`` must satisfy ``has_unique_ids``.
    """
    hot_keys_by_col = _find_hot_keys(df, lookups)

    def resolve_lookup(lookup: Lookup) -> DataFrame:
        keys_df = project_columns(df, {key: "id", "_via": lookup.via})
        hot_keys = hot_keys_by_col.get(lookup.via)
        return _join(
            keys_df, lookup.dimension("_via"), "_via", "left", hot_keys, key
        ).drop("_via")

    return [resolve_lookup(lookup) for lookup in lookups]


def has_unique_ids(df: DataFrame) -> bool:
    """Return whether every row has a unique, non-null ``id``."""
    return df.agg(F.count("*") == F.count_distinct("id")).first()[0]


def join_required_lookup(df: DataFrame, lookup: Lookup) -> DataFrame:
    """Add a lookup's columns, dropping rows whose foreign key is null or unmatched."""
    non_null_df = df.where(F.isnotnull(lookup.via))
    hot_keys = _find_hot_keys(non_null_df, [lookup]).get(lookup.via)
    return _join(
        non_null_df, lookup.dimension(lookup.via), lookup.via, "inner", hot_keys, "id"
    )


def _find_hot_keys(df: DataFrame, lookups: Iterable[Lookup]) -> dict[str, HotKeys]:
    """Find hot keys for the lookups that may shuffle, provided ``df`` has a row id to salt by."""
    shuffle_keys = {lookup.via for lookup in lookups if lookup.may_shuffle()}
    return (
        find_hot_keys(df, *shuffle_keys)
        if shuffle_keys and get_row_id_column(df)
        else {}
    )


def join_rollups(
    parent_df: DataFrame, key: str, child_key: str, *rollup_dfs: DataFrame
) -> DataFrame:
    """Left-join rollups that are unique on ``child_key``. Unmatched parents get nulls, not zeros.

    Both sides are unique on the join key, so these joins cannot be skewed. They share one shuffle
    of ``parent_df`` and reuse the partitioning from each rollup's aggregation.
    """
    for rollup_df in rollup_dfs:
        parent_df = parent_df.join(
            rollup_df.withColumnRenamed(child_key, key), key, "left"
        )
    return parent_df


def find_missing_keys(
    target_df: DataFrame, source_df: DataFrame, key: str
) -> DataFrame:
    """Return the rows of ``target_df`` whose key is missing from ``source_df``."""
    return target_df.join(source_df.select(key).distinct(), key, "left_anti")


def lookup_keys(
    table: DataFrame, keys_df: DataFrame, key: str, found_col: str = "found"
) -> DataFrame:
    """Return one row per distinct non-null key, with the table's columns and a match flag."""
    distinct_keys_df = keys_df.select(key).where(F.isnotnull(key)).distinct()
    joined_df = distinct_keys_df.join(
        table.withColumn(found_col, F.lit(True)), key, "left"
    )
    return joined_df.withColumn(found_col, F.isnotnull(found_col))
