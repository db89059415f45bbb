"""Database-style constraint checks, applied before writing."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulview.functions.aggregates import conditional_counts, total
from haulview.functions.columns import join_or_null, matching_labels

NULL_KEY = "null_key"
DUPLICATE_KEY = "repeated_key"


@dataclass(frozen=True)
class MaxLength:
    """Limit a string column to ``length`` code points."""

    column: str
    length: int

    def is_broken(self) -> Column:
        """Return a predicate matching rows that violate the rule."""
        return F.char_length(self.column) > self.length


@dataclass(frozen=True)
class NotNull:
    """Require a column to be non-null."""

    column: str

    def is_broken(self) -> Column:
        """Return a predicate matching rows that violate the rule."""
        return F.isnull(self.column)


@dataclass(frozen=True)
class Constraints:
    """A primary key constraint (unique and non-null) plus named row-level rules."""

    key: str
    rules: Mapping[str, MaxLength | NotNull] = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        """All rule names, in reporting order."""
        return [NULL_KEY, DUPLICATE_KEY, *self.rules]

    def reasons(self, key_count_col: str) -> Column:
        """Return a row's violated rules as a comma-separated string, or null if there are none.

        ``key_count_col`` holds the number of rows that share the row's key.
        """
        return join_or_null(
            matching_labels(self._key_rules(key_count_col) | self._row_rules()), ","
        )

    def violation_counts(self, df: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Return one row with ``row_count``, a violation count per rule, and ``extra_aggs``.

        ``extra_aggs`` are additional aggregates over the key column.
        """
        per_key_df = df.groupBy(self.key).agg(
            F.count("*").alias("_copies"), *conditional_counts(self._row_rules())
        )
        key_rules = self._key_rules("_copies")
        return per_key_df.agg(
            total("_copies").alias("row_count"),
            *(
                total("_copies", is_violated).alias(name)
                for name, is_violated in key_rules.items()
            ),
            *(total(name).alias(name) for name in self.rules),
            *extra_aggs,
        )

    def _key_rules(self, key_count_col: str) -> dict[str, Column]:
        is_null_key = F.isnull(self.key)
        return {
            NULL_KEY: is_null_key,
            DUPLICATE_KEY: ~is_null_key & (F.col(key_count_col) > 1),
        }

    def _row_rules(self) -> dict[str, Column]:
        return {name: rule.is_broken() for name, rule in self.rules.items()}


def check_constraints(df: DataFrame, constraints: Constraints) -> DataFrame:
    """Return one row per ``rule`` with its violation count and the number of rows checked."""
    counts_df = constraints.violation_counts(df)
    per_rule_df = counts_df.unpivot(
        "row_count", constraints.names, "rule", "violations"
    )
    return per_rule_df.select("rule", "violations", "row_count")


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return duplicate keys with their ``occurrences``, ignoring keys that contain a null."""
    non_null_df = df.dropna(subset=list(keys))
    counts_df = non_null_df.groupBy(*keys).agg(
        F.count("*").alias("occurrences"), *aggregates
    )
    return counts_df.where("occurrences > 1")
