"""The daily sales job and its multi-day forms: backfill, catch-up and rerun.

All days of a run go through each step together (dates are rows, not a driver loop): extract the
API's pages to the raw zone, stage the landed raw files, publish the staged records to the lake,
list the lake, and append one run-log row per day. Every write replaces only the days of the run,
so rerunning a day or a range gives the same lake.
"""

from __future__ import annotations

import datetime as _dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.plans import lake as L
from saleslake.plans.extract import extract_to_raw
from saleslake.plans.layout import Zones
from saleslake.plans.staging import landed_to_staging
from saleslake.schemas import SALES_FIELDS
from saleslake.sources.avro import path_exists


def day_range(start: str | _dt.date, end: str | _dt.date) -> list[_dt.date]:
    """Every day from ``start`` to ``end``, both included; a reversed range is rejected."""
    s, e = _dt.date.fromisoformat(str(start)), _dt.date.fromisoformat(str(end))
    if s > e:
        raise ValueError(f"start {s} is after end {e}")
    return [s + _dt.timedelta(days=i) for i in range((e - s).days + 1)]


def read_landed(spark: SparkSession, raw_root: str, days: list[_dt.date]) -> DataFrame:
    """Landed records of ``days`` as ``(file_path, ds, record)``: one row per line of the JSON Lines that
    the extract writes, the day from the ``ds=`` folder. The day list becomes a partition filter, so only
    those folders are listed and read; large files are split over tasks."""
    df = spark.read.format("text").schema("value STRING, ds DATE").load(raw_root)
    return df.where(F.col("ds").isin([str(d) for d in days])).select(
        F.col("_metadata.file_path").alias("file_path"), "ds", F.col("value").alias("record")
    )


def earlier_attempts(spark: SparkSession, run_log: str, days: list[_dt.date]) -> DataFrame:
    """(ds, attempts) of the days in the run log that have run before."""
    if not path_exists(spark, run_log):
        return spark.createDataFrame([], "ds DATE, attempts BIGINT")
    return spark.read.parquet(run_log).where(F.col("ds").isin(days)).groupBy("ds").agg(F.count(F.lit(1)).alias("attempts"))


def run_days(spark: SparkSession, responses: DataFrame, days: list[_dt.date], zones: Zones,
             max_page: int | None = None) -> DataFrame:
    """Run the daily job for ``days`` at once; returns the run-log rows of this run:
    ds, records_landed, records_staged, records_rejected, failed_pages, lake_files."""
    if not days:
        raise ValueError("a non-empty set of days is required")
    started = _dt.datetime.now(_dt.timezone.utc)
    run_id = time.time_ns() // 1000
    ex = extract_to_raw(spark, responses, days, zones, max_page)
    per_day = ex.per_day.cache()
    land = [r[0] for r in per_day.where(~F.col("kept_old")).select("ds").collect()]

    staged_counts = None
    if land:
        st = landed_to_staging(spark, read_landed(spark, zones.raw, land), zones)
        L.publish(st.records, zones.lake)
        empty = [r[0] for r in st.per_day.where(F.col("records_staged") == 0).select("ds").collect()]
        landed_days = {r[0] for r in st.per_day.select("ds").collect()}
        # Days landed with no file (nothing was written for them) and days with no valid record.
        L.clear_days(spark, zones.lake, sorted(set(empty) | (set(land) - landed_days)))
        staged_counts = st.per_day.select("ds", "records_staged")

    files = L.files_per_day(spark, zones.lake, days)
    out = per_day
    if staged_counts is not None:
        out = out.join(staged_counts, "ds", "left")
    else:
        out = out.withColumn("records_staged", F.lit(None).cast("bigint"))
    out = (
        out.withColumn("records_staged", F.when(F.col("kept_old"), F.lit(0)).otherwise(F.coalesce("records_staged", F.lit(0))))
        .join(files, "ds", "left")
        .select(
            "ds", "records_landed", F.col("records_staged").cast("bigint").alias("records_staged"),
            (F.col("records_landed") - F.col("records_staged")).cast("bigint").alias("records_rejected"),
            F.col("failed_pages").cast("int").alias("failed_pages"),
            F.coalesce("lake_files", F.lit(0)).cast("bigint").alias("lake_files"),
            "kept_old",
        )
    )
    ended = _dt.datetime.now(_dt.timezone.utc)
    out = out.join(earlier_attempts(spark, zones.run_log, days), "ds", "left")
    number = F.array_position(F.array(*[F.lit(d) for d in days]), F.col("ds")) - 1
    log = out.select(
        (F.lit(run_id) + number).cast("bigint").alias("run_id"), "ds",
        (F.coalesce("attempts", F.lit(0)) + 1).cast("int").alias("attempt"),
        F.lit(started).alias("started_at"), F.lit(ended).alias("ended_at"),
        F.when(F.col("kept_old"), F.lit("failed")).otherwise(F.lit("success")).alias("state"),
        F.col("records_staged").alias("rows_written"), "failed_pages",
        "records_landed", "records_staged", "records_rejected", "lake_files",
    )
    log.write.mode("append").parquet(zones.run_log)
    per_day.unpersist()
    written = spark.read.parquet(zones.run_log).where(F.col("run_id").between(run_id, run_id + len(days) - 1))
    return written.select("ds", "records_landed", "records_staged", "records_rejected", "failed_pages", "lake_files")


def daily_sales_run(spark: SparkSession, responses: DataFrame, ds: str | _dt.date, zones: Zones,
                    max_page: int | None = None) -> DataFrame:
    return run_days(spark, responses, [_dt.date.fromisoformat(str(ds))], zones, max_page)


def backfill_range(spark: SparkSession, responses: DataFrame, start, end, zones: Zones,
                   max_page: int | None = None) -> DataFrame:
    """Every day of the inclusive range, all at once; days with no page give a zero row."""
    return run_days(spark, responses, day_range(start, end), zones, max_page)


def done_days(runs: DataFrame) -> DataFrame:
    """Days with a run whose state is success (any case) and that had no failed page."""
    return runs.where((F.lower(F.col("state")) == "success") & (F.col("failed_pages") == 0)).select("ds").distinct()


def catch_up_missing_days(spark: SparkSession, responses: DataFrame, runs: DataFrame, start, end,
                          zones: Zones, max_page: int | None = None) -> DataFrame:
    """Run only the days of the range that have no complete successful run in ``runs`` (and in this
    job's own run log); done days are left untouched."""
    days = day_range(start, end)
    done = done_days(runs.select("ds", "state", "failed_pages"))
    try:
        done = done.unionByName(done_days(spark.read.parquet(zones.run_log).select("ds", "state", "failed_pages")))
    except Exception as e:  # no run log yet
        if "PATH_NOT_FOUND" not in str(e) and "does not exist" not in str(e):
            raise
    lo, hi = str(days[0]), str(days[-1])
    done_in_range = {r[0] for r in done.where(F.col("ds").between(lo, hi)).collect()}
    todo = [d for d in days if d not in done_in_range]
    if not todo:
        return spark.createDataFrame([], "ds DATE, records_landed BIGINT, records_staged BIGINT, "
                                         "records_rejected BIGINT, failed_pages INT, lake_files BIGINT")
    return run_days(spark, responses, todo, zones, max_page)


def rerun_day(spark: SparkSession, responses: DataFrame, ds, zones: Zones, max_page: int | None = None) -> DataFrame:
    """Rerun one published day: its partition is replaced with what the run publishes now (kept when
    every page fails); other days stay. Returns every record in the lake afterwards."""
    run_days(spark, responses, [_dt.date.fromisoformat(str(ds))], zones, max_page)
    return L.read_lake(spark, zones.lake).select("ds", *SALES_FIELDS)


__all__ = [
    "day_range", "read_landed", "run_days", "daily_sales_run", "backfill_range", "done_days",
    "catch_up_missing_days", "rerun_day",
]
