"""Staging zone against published lake: what differs per day, and republishing just those days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.plans.lake import publish, read_lake
from saleslake.schemas import SALES_FIELDS
from saleslake.sources.tables import rebalance


def record_differences(staged: DataFrame, lake: DataFrame) -> DataFrame:
    """Per run day found in either table: staged_records, lake_records, missing_records (staged without a
    counterpart in the lake) and extra_records (the reverse).

    Identical records are separate sales, so each distinct record is counted on both sides. The counts are
    partial before the shuffle, which is keyed by whole records, so a busy day is spread over all tasks.
    """
    columns = ["ds", *SALES_FIELDS]
    both = staged.select(*columns, F.lit(1).alias("s"), F.lit(0).alias("l")).union(
        lake.select(*columns, F.lit(0).alias("s"), F.lit(1).alias("l"))
    )
    counted = both.groupBy(*columns).agg(F.sum("s").alias("s"), F.sum("l").alias("l"))
    return counted.groupBy("ds").agg(
        F.sum("s").alias("staged_records"), F.sum("l").alias("lake_records"),
        F.sum(F.greatest(F.col("s") - F.col("l"), F.lit(0))).cast("bigint").alias("missing_records"),
        F.sum(F.greatest(F.col("l") - F.col("s"), F.lit(0))).cast("bigint").alias("extra_records"),
    )


def repair_lake(spark: SparkSession, staged: DataFrame, dataset: str) -> DataFrame:
    """Republish the days whose lake partition isn't exactly what is staged; other partitions stay.

    Days without staged records are left alone. Returns the lake afterwards, a row per day: ds,
    republished, records and price_total. A second run finds nothing to republish.
    """
    differing = record_differences(staged, read_lake(spark, dataset)).where(
        (F.col("staged_records") > 0) & (F.col("missing_records") + F.col("extra_records") > 0)
    )
    days = [r[0] for r in differing.select("ds").collect()]  # bounded by the calendar
    if days:
        publish(rebalance(staged.where(F.col("ds").isin(days)), "ds"), dataset)
    return read_lake(spark, dataset).groupBy("ds").agg(
        F.count(F.lit(1)).alias("records"), F.sum(F.col("price").cast("decimal(20,0)")).cast("decimal(38,0)").alias("price_total")
    ).select("ds", F.col("ds").isin(days).alias("republished"), "records", "price_total")
