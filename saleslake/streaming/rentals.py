"""Hourly rental counts from a stream of rental rows, with repeats and late rows.

Rows are deduplicated on rental_id with no watermark (a row weeks late still counts, a repeated row
counts once); the distinct rentals are counted per UTC hour of rental_date in update mode, and each
micro-batch upserts the hours it changed into a table keyed by hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from saleslake.functions.timeutil import utc_hour
from saleslake.schemas import RENTAL_SCHEMAS
from saleslake.streaming.keyed import KeyedTable, start_upserts

KEYS = ["rental_hour"]


def start_hourly_counts(spark: SparkSession, incoming: str, table: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    rows = spark.readStream.schema(RENTAL_SCHEMAS["rental"]).parquet(incoming)
    counts = (
        rows.select("rental_id", "rental_date").dropDuplicates(["rental_id"])
        .groupBy(utc_hour(F.col("rental_date")).alias("rental_hour"))
        .agg(F.count(F.lit(1)).alias("rentals"))
    )
    return start_upserts(counts, table, KEYS, checkpoint, available_now)


def hourly_counts(spark: SparkSession, table: str) -> DataFrame:
    return KeyedTable(spark, table, KEYS).read().select("rental_hour", "rentals")
