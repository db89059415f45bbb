"""Aggregate expressions that roll up child rows to one value per parent.

These are column expressions, so any number of them can share one ``groupBy``. Results are
independent of input row order, provided that ``order_by`` has no ties within a group.

The list aggregates collect an entire group into one value. Use them when that value is the desired
output, and ``operators.histories.paginate_history`` when a group may be too large for one value.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from haulview.functions.columns import ColumnOrName, as_column, join_or_null
from haulview.functions.json_text import json_text


def total(col: ColumnOrName, where: Column | None = None) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(_only(col, where)), F.lit(0))


def conditional_counts(conditions: Mapping[str, ColumnOrName]) -> list[Column]:
    """Return one aliased count per condition. A row counts toward every condition it matches."""
    return [F.count_if(condition).alias(name) for name, condition in conditions.items()]


def last_activity(time_col: ColumnOrName, where: Column | None = None) -> Column:
    """Return the latest timestamp among matching rows, e.g. when a status was last reached."""
    return F.max(_only(time_col, where))


def latest_value(
    col: ColumnOrName, order_by: Sequence[ColumnOrName], where: Column | None = None
) -> Column:
    """Return the value from the last matching row in the given order, even if it is null."""
    return F.max_by(col, _only(F.struct(*order_by), where))


def all_complete(completed: ColumnOrName, excluded: ColumnOrName) -> Column:
    """Return whether all non-excluded rows are complete.

    Rows where either flag is null are ignored. The result is null if no rows remain.
    """
    return F.bool_and(_only(completed, ~as_column(excluded)))


def ordered_values(
    col: ColumnOrName, order_by: Sequence[ColumnOrName], where: Column | None = None
) -> Column:
    """Collect the values of matching rows into an array in the given order."""
    entry = F.struct(*order_by, as_column(col).alias("_value"))
    return F.sort_array(F.collect_list(_only(entry, where)))["_value"]


def concat_ordered(
    col: ColumnOrName, order_by: Sequence[ColumnOrName], separator: str
) -> Column:
    """Concatenate non-null strings in order, keeping duplicates; null if there are none."""
    return join_or_null(ordered_values(col, order_by, F.isnotnull(col)), separator)


def concat_distinct(
    col: ColumnOrName, separator: str, where: Column | None = None
) -> Column:
    """Concatenate distinct non-null strings in code point order; null if there are none."""
    return join_or_null(F.sort_array(F.collect_set(_only(col, where))), separator)


def event_history(record: Column, order_by: Sequence[ColumnOrName]) -> Column:
    """Build a JSON array with one object per row, in the given order."""
    return json_text(ordered_values(record, order_by))


def concat_json_arrays(
    json_col: ColumnOrName, order_by: Sequence[ColumnOrName]
) -> Column:
    """Concatenate non-empty JSON arrays into one, in the given order, without parsing them."""
    elements = F.substring(json_col, 2, F.char_length(json_col) - 2)
    return F.concat(F.lit("["), concat_ordered(elements, order_by, ","), F.lit("]"))


def _only(col: ColumnOrName, where: Column | None) -> ColumnOrName:
    return col if where is None else F.when(where, as_column(col))
