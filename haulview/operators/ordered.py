"""Window functions that scale to groups of any size.

A standard window sorts each group in one task. ``scan_groups`` gives the same results, but splits
large groups into segments and scans them independently. Each of those segments is also aggregated
to one row, and a scan over these summaries gives the value to carry into each segment.

With no keys, the whole table is one group, which allows global ranking without a single-task sort.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from haulview.functions.aggregates import latest_value
from haulview.functions.columns import ColumnOrName, as_column
from haulview.operators.segments import SEGMENT, Segments

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class _Fold:
    """An associative aggregation in three forms: windowed, per segment and pairwise."""

    scan: Callable[[ColumnOrName], Column]
    reduce: Callable[[Column, Sequence[str]], Column]
    combine: Callable[[Column, Column], Column]


_SUM = _Fold(
    scan=F.sum,
    reduce=lambda value, order_by: F.sum(value),
    combine=lambda acc, x: F.coalesce(acc + x, acc, x),
)
_MAX = _Fold(
    scan=F.max, reduce=lambda value, order_by: F.max(value), combine=F.greatest
)
_LAST = _Fold(
    scan=lambda value: F.last(value, ignorenulls=True),
    reduce=lambda value, order_by: latest_value(value, order_by, value.isNotNull()),
    combine=lambda acc, x: F.coalesce(x, acc),
)


@dataclass(frozen=True)
class Measure:
    """A window aggregate that ``scan_groups`` computes for each row within its group."""

    value: Column
    fold: _Fold
    frame: tuple[int, int]


def position() -> Measure:
    """Return a measure for the 1-based row number within the group."""
    return running_sum(F.lit(1))


def running_sum(value: ColumnOrName) -> Measure:
    """Return a measure for the cumulative sum, including the current row."""
    return Measure(as_column(value), _SUM, _CUMULATIVE_FRAME)


def previous_non_null(value: ColumnOrName) -> Measure:
    """Return a measure for the previous non-null value. Wrap it in a struct to include nulls."""
    return Measure(as_column(value), _LAST, _PRECEDING_FRAME)


def preceding_max(value: ColumnOrName) -> Measure:
    """Return a measure for the maximum over all preceding rows."""
    return Measure(as_column(value), _MAX, _PRECEDING_FRAME)


def group_sum(value: ColumnOrName) -> Measure:
    """Return a measure for the sum over the entire group."""
    return Measure(as_column(value), _SUM, _UNBOUNDED_FRAME)


def group_size() -> Measure:
    """Return a measure for the group's row count."""
    return group_sum(F.lit(1))


def group_last(value: ColumnOrName) -> Measure:
    """Return a measure for the last non-null value in the entire group."""
    return Measure(as_column(value), _LAST, _UNBOUNDED_FRAME)


def scan_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], /, **measures: Measure
) -> DataFrame:
    """Add one column per measure, partitioning by ``keys`` and sorting ascending by ``order_by``.

    ``order_by`` must have no ties within a group. ``df`` is read several times, including two eager
    passes to find segment boundaries, so pass a table scan or a materialized DataFrame.
    """
    segments = Segments.find(df, keys, order_by)
    if not segments:
        return df.withColumns(
            _build_window_columns(
                measures, Window.partitionBy(*keys).orderBy(*order_by)
            )
        )

    segmented_df = segments.number(df)
    segment_window = Window.partitionBy(*keys, SEGMENT).orderBy(*order_by)
    partial_df = segmented_df.withColumns(
        _build_window_columns(measures, segment_window)
    )
    carries_df = _compute_segment_carries(
        segmented_df, segments, keys, order_by, measures
    )

    # There are at most two segments per boundary, so this broadcast does not grow with the data.
    same_group = [F.col(key).eqNullSafe(F.col("_carried")[key]) for key in keys]
    same_segment = F.col(SEGMENT) == F.col("_carried")[SEGMENT]
    joined_df = partial_df.join(
        F.broadcast(carries_df), [same_segment, *same_group], "left"
    )
    final_cols = {
        name: _combine_with_carry(name, measure) for name, measure in measures.items()
    }
    return joined_df.withColumns(final_cols).drop(SEGMENT, "_carried")


def sort_newest_first(df: DataFrame, time_col: str, key: str) -> DataFrame:
    """Sort by descending time, breaking ties by descending key."""
    return df.orderBy(F.desc(time_col), F.desc(key))


def rank_newest_first(
    df: DataFrame, time_col: str, key: str, rank_col: str
) -> DataFrame:
    """Add each row's 1-based rank in ``sort_newest_first`` order."""
    ranked_df = scan_groups(
        df, [], [time_col, key], _place=position(), _size=group_size()
    )
    return ranked_df.withColumn(rank_col, F.expr("_size - _place + 1")).drop(
        "_place", "_size"
    )


def _build_window_columns(
    measures: dict[str, Measure], window: WindowSpec
) -> dict[str, Column]:
    return {
        name: measure.fold.scan(measure.value).over(window.rowsBetween(*measure.frame))
        for name, measure in measures.items()
    }


def _compute_segment_carries(
    segmented_df: DataFrame,
    segments: Segments,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: dict[str, Measure],
) -> DataFrame:
    """For each segment, aggregate every measure over the preceding segments or the entire group."""
    split_groups_df = segmented_df.where(segments.is_split())
    summaries_df = split_groups_df.groupBy(*keys, SEGMENT).agg(
        F.max(segments.group()).alias("_group"),
        *(
            measure.fold.reduce(measure.value, order_by).alias(n)
            for n, measure in measures.items()
        ),
    )
    carry_measures = {
        name: Measure(
            F.col(name),
            m.fold,
            m.frame if m.frame == _UNBOUNDED_FRAME else _PRECEDING_FRAME,
        )
        for name, m in measures.items()
    }
    carry_window = Window.partitionBy("_group", *keys).orderBy(SEGMENT)
    carries_df = summaries_df.withColumns(
        _build_window_columns(carry_measures, carry_window)
    )
    return carries_df.select(F.struct("*").alias("_carried"))


def _combine_with_carry(name: str, measure: Measure) -> Column:
    carry = F.col("_carried")[name]
    segment_value = F.col(name)
    if measure.frame == _UNBOUNDED_FRAME:
        return F.coalesce(carry, segment_value)
    return measure.fold.combine(carry, segment_value)
