"""Structured Streaming jobs: incremental staging of raw files, live per-day sales totals, payment
upserts and hourly rental counts.

Each job keeps its progress in a checkpoint folder, so it can be stopped and restarted at any point.
Staged records are written by a ``foreachBatch`` writer that overwrites only the partition of its batch id,
so a batch replayed after a failure replaces its earlier attempt instead of adding to it. The other jobs
upsert what a batch changed into a table with one row per key.
"""
