"""Structured Streaming jobs.

Each job has two entry points. ``start_*`` takes any streaming DataFrame and returns the running
query. ``stream_*`` replays a stored table through it to backfill the output.

No job sets a watermark, so late data is never dropped. State therefore grows with the number of
keys, and is kept in RocksDB rather than on the heap.
"""
