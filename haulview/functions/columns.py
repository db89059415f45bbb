"""Column helpers for null-safe comparisons, labels and names."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return F.col(col) if isinstance(col, str) else col


def quoted(name: str) -> str:
    """Quote a column name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def is_true(condition: ColumnOrName) -> Column:
    """Evaluate a condition, treating null as false."""
    return as_column(condition).eqNullSafe(True)


def is_distinct_from(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return whether two values differ, using a null-safe comparison."""
    return ~as_column(left).eqNullSafe(as_column(right))


def classify(rules: Mapping[str, Column], default: str | None = None) -> Column:
    """Return the label of the first matching rule. A null condition does not match."""
    (first_label, first_condition), *remaining_rules = rules.items()
    case_expr = F.when(first_condition, first_label)
    for label, condition in remaining_rules:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def matching_labels(rules: Mapping[str, Column]) -> Column:
    """Return an array of the labels of all matching rules, in rule order."""
    return F.array_compact(
        F.array(*(F.when(cond, label) for label, cond in rules.items()))
    )


def join_or_null(array_col: Column, separator: str) -> Column:
    """Concatenate an array of strings. An empty array yields null instead of an empty string."""
    return F.when(F.size(array_col) > 0, F.array_join(array_col, separator))


def compose_name(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Concatenate two name parts, separated by a space.

    The result is null if the first part is null. If the second is null, the trailing space is
    preserved because downstream consumers match on the exact published string.
    """
    return F.concat(first, F.lit(" "), F.coalesce(second, F.lit("")))
