"""Exact percentiles of groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulview.operators.ordered import group_size, position, scan_groups


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    row_id: str,
    fractions: Mapping[str, float],
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Compute the named percentiles of a non-null ``value_col``, plus ``aggregates``, per group.

    A percentile is the linearly interpolated value at index ``fraction * (n - 1)`` in sort order.
    Spark's ``percentile`` gives the same result but holds a group's values in the memory of one
    task. Here the values are ranked in parallel, and only those at the required indexes are used.
    """
    ranked = scan_groups(
        df, keys, [value_col, row_id], _rank=position(), _size=group_size()
    )

    def value_at(index: Column) -> Column:
        return F.max(F.when(F.col("_rank") - 1 == index, F.col(value_col)))

    def percentile(fraction: float) -> Column:
        index = (F.col("_size") - 1) * fraction
        lower = value_at(F.floor(index))
        upper = value_at(F.ceil(index))
        return lower + (upper - lower) * F.max(index - F.floor(index))

    percentiles = (
        percentile(fraction).alias(name) for name, fraction in fractions.items()
    )
    return ranked.groupBy(*keys).agg(*aggregates, *percentiles)
