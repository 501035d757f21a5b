"""API responses → raw zone: land every record of every good page as raw JSON per run day.

The response table is resolved to the latest response per (ds, page) and written once with each
page's verdict (the page log); records and failures are both derived from that table, so a live API
is never called twice for one run. Records are landed unvalidated as JSON Lines under
``<raw>/ds=YYYY-MM-DD/``. A day whose pages all failed keeps its earlier raw data; a day whose pages
are good but hold no record (or that has no page at all) is cleared.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.plans.layout import Zones
from saleslake.sources.api import page_records, resolved_pages
from saleslake.sources.tables import rebalance


@dataclass
class Extracted:
    """What an extract run produced: landed records, failed pages and a summary per requested day."""

    records: DataFrame
    failures: DataFrame
    per_day: DataFrame


def days_frame(spark: SparkSession, days) -> DataFrame:
    """A one-column (ds) DataFrame of requested days, from a list of dates or a DataFrame."""
    if isinstance(days, DataFrame):
        return days.select(F.col("ds").cast("date").alias("ds")).distinct()
    if not days:
        raise ValueError("a non-empty set of days is required")
    return spark.createDataFrame([(str(d),) for d in sorted(set(days))], "ds STRING").select(F.col("ds").cast("date"))


def extract_to_raw(spark: SparkSession, responses: DataFrame, days, zones: Zones,
                   max_page: int | None = None) -> Extracted:
    """Land the API's records for ``days`` (a list of dates or a DataFrame with column ds)."""
    if not zones.raw:
        raise ValueError("raw root is required")
    wanted = days_frame(spark, days)
    if isinstance(days, DataFrame) and wanted.isEmpty():
        raise ValueError("a non-empty set of days is required")
    if isinstance(days, DataFrame):
        r = responses.join(wanted, "ds", "left_semi")
    else:
        r = responses.where(F.col("ds").isin([str(d) for d in days]))
    run = f"{zones.work}/extract-{uuid.uuid4().hex[:12]}"

    resolved_pages(r, max_page).write.mode("overwrite").parquet(f"{run}/pages")
    pages = spark.read.parquet(f"{run}/pages")
    (
        rebalance(pages.drop("value"), "ds").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("ds").parquet(zones.pages)
    )

    stats = pages.groupBy("ds").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count(F.when(F.col("good"), 1)).alias("good_pages"),
        F.coalesce(F.sum(F.when(F.col("good"), F.col("records"))), F.lit(0)).cast("bigint").alias("records_landed"),
    )
    per_day = wanted.join(stats, "ds", "left").fillna(0, ["pages", "good_pages", "records_landed"]).select(
        "ds", "pages", "good_pages", (F.col("pages") - F.col("good_pages")).cast("int").alias("failed_pages"),
        "records_landed", ((F.col("pages") > 0) & (F.col("good_pages") == 0)).alias("kept_old"),
    )

    records = page_records(pages).select("ds", "page", F.col("pos").cast("int").alias("pos"), F.to_json("v").alias("record"))
    land_days = per_day.where(~F.col("kept_old")).select("ds")
    # A day with nothing to land gets one blank line: the dynamic overwrite then replaces the day's
    # old files with a file that holds no record.
    blanks = per_day.where(~F.col("kept_old") & (F.col("records_landed") == 0)).select(
        "ds", F.lit(None).cast("int").alias("page"), F.lit(None).cast("int").alias("pos"), F.lit("").alias("record")
    )
    landing = records.join(land_days, "ds", "left_semi").unionByName(blanks)
    (
        rebalance(landing, "ds").sortWithinPartitions("ds", "page", "pos").select("ds", "record")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("ds").text(zones.raw)
    )
    failures = pages.where(~F.col("good")).select("ds", "page", "status", "reason")
    return Extracted(records, failures, per_day)
