"""Source-to-target synchronization: cycles, schedules, backfills and repairs."""
