"""Default reference time and thresholds for jobs.

Jobs filter rows by a ``clock`` argument rather than the system time, so results are reproducible.
The CLI always passes one; ``CLOCK`` is the default for Python callers that omit it.
"""

from datetime import datetime, timedelta

from haulview.functions.times import TimeWindow

CLOCK = datetime(2026, 1, 15, 12)

# Start date for backfills and daily reports.
HISTORY_START = datetime(2025, 12, 1)

# Lookback window: a sync reads requests created within this many days before its reference time.
WINDOW_DAYS = 7
WINDOW = TimeWindow.trailing(CLOCK, WINDOW_DAYS)

# Targets sync every 15 minutes and are considered stale shortly after one missed run.
FRESHNESS_LIMIT = timedelta(minutes=20)

# A sync cycle should take at most 10% of the 14 minutes for which it may lock the target.
SLOW_CYCLE_THRESHOLD = timedelta(seconds=84)
