"""The current payment table maintained from a stream of payment versions.

A streaming aggregation keeps, per payment_id, the version with the latest last_update seen so far
(state in the checkpoint); each micro-batch emits the ids it changed and upserts them into a table keyed
by payment_id. Versions arriving out of order never replace a newer one, and a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from saleslake.operators.rental import PAYMENT_COLUMNS
from saleslake.schemas import RENTAL_SCHEMAS
from saleslake.streaming.keyed import KeyedTable, start_upserts

KEYS = ["payment_id"]


def start_payment_upserts(spark: SparkSession, incoming: str, table: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    versions = spark.readStream.schema(RENTAL_SCHEMAS["payment"]).parquet(incoming)
    others = [c for c in PAYMENT_COLUMNS if c != "payment_id"]
    current = versions.groupBy("payment_id").agg(F.max_by(F.struct(*others), "last_update").alias("v")).select(
        "payment_id", *[F.col("v." + c).alias(c) for c in others]
    )
    return start_upserts(current, table, KEYS, checkpoint, available_now)


def payment_table(spark: SparkSession, table: str) -> DataFrame:
    """One row per payment_id: its latest version, all columns as stored."""
    return KeyedTable(spark, table, KEYS).read().select(*PAYMENT_COLUMNS)
