"""Spark-native daily sales ingestion and film-rental analytics.

Subpackages:

- ``sources``: readers and writers (store tables, API page responses, raw zone, Avro).
- ``functions``: column expressions (strict JSON parsing, sales conformance, lake paths, UTC time).
- ``operators``: DataFrame operators (rental reports, rental and sales analytics, graph, approximate).
- ``plans``: the ingestion jobs (extract, stage, publish, backfill, catch-up, rerun) and the run log.
- ``streaming``: Structured Streaming jobs for incremental staging and live totals.
- ``jobs``: one function ``(spark, folder)`` per named query over a folder of Parquet tables.
"""

__version__ = "0.1.0"
