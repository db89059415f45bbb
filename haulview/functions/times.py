"""Timezone-naive helpers for time windows, durations and periods.

All timestamps are local wall-clock times (``timestamp_ntz``). Some built-in functions, such as
``date_trunc`` and ``timestamp_diff``, convert them through the session time zone, which shifts
values in daylight-saving gaps. These helpers use interval arithmetic to avoid that conversion.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulview.functions.columns import ColumnOrName, as_column

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Epoch for period indices. It is a Monday and no valid timestamp precedes it.
_PERIOD_ORIGIN = datetime(1, 1, 1)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. A plain ``lit`` would attach a time zone."""
    if timestamp.tzinfo is not None:
        raise ValueError(f"expected a local time without a zone, got {timestamp}")
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'")


def date_literal(day: date) -> Column:
    """Create a date literal."""
    return F.expr(f"DATE '{day.isoformat()}'")


def day_of(time_col: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(time_col).cast("date")


def week_of(time_col: ColumnOrName) -> Column:
    """Truncate a timestamp to the Monday that starts its week."""
    return F.trunc(day_of(time_col), "week")


def month_of(time_col: ColumnOrName) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.trunc(day_of(time_col), "month")


def elapsed_whole_units(
    start: ColumnOrName, end: ColumnOrName, unit: timedelta
) -> Column:
    """Return the number of whole units between two timestamps."""
    return F.call_function("div", as_column(end) - as_column(start), F.lit(unit))


def elapsed(start: ColumnOrName, end: ColumnOrName, unit: timedelta = SECOND) -> Column:
    """Return the signed, fractional duration from ``start`` to ``end`` in the given unit."""
    return elapsed_whole_units(start, end, MICROSECOND) / (unit / MICROSECOND)


def period_index(time_col: ColumnOrName, period: timedelta) -> Column:
    """Return the index of the half-open period containing a timestamp."""
    return elapsed_whole_units(timestamp_ntz_literal(_PERIOD_ORIGIN), time_col, period)


def period_start(time_col: ColumnOrName, period: timedelta) -> Column:
    """Return the start of the half-open period containing a timestamp."""
    return timestamp_ntz_literal(_PERIOD_ORIGIN) + F.lit(period) * period_index(
        time_col, period
    )


@dataclass(frozen=True)
class TimeWindow:
    """A half-open interval ``[start, end)``, with no upper bound if ``end`` is ``None``."""

    start: datetime
    end: datetime | None = None

    def __post_init__(self) -> None:
        if self.end is not None and self.end < self.start:
            raise ValueError(f"the window ends before it starts: {self}")

    def __str__(self) -> str:
        return f"[{self.start}, {self.end or 'open'})"

    @classmethod
    def trailing(
        cls, clock: datetime, days: int, *, bounded: bool = True
    ) -> TimeWindow:
        """Create a lookback window of ``days`` days from ``clock``, open-ended unless ``bounded``."""
        if days <= 0:
            raise ValueError(f"a window must be at least one day long, got {days}")
        return cls(clock - days * DAY, clock if bounded else None)

    def contains(self, time_col: ColumnOrName) -> Column:
        """Return whether a timestamp is in the window, or null for a null timestamp."""
        time_col = as_column(time_col)
        start_cond = time_col >= timestamp_ntz_literal(self.start)
        return (
            start_cond
            if self.end is None
            else start_cond & (time_col < timestamp_ntz_literal(self.end))
        )

    def filter(self, df: DataFrame, time_col: ColumnOrName) -> DataFrame:
        """Return the rows whose timestamp is in the window."""
        return df.where(self.contains(time_col))

    def slices(self, length: timedelta) -> list[TimeWindow]:
        """Split the window into contiguous slices of the given length. The last may be shorter."""
        if self.end is None or length <= timedelta(0):
            raise ValueError(
                "slicing needs a window with an end and a positive slice length"
            )
        num_slices = -((self.start - self.end) // length)
        starts = (self.start + index * length for index in range(num_slices))
        return [TimeWindow(start, min(start + length, self.end)) for start in starts]
