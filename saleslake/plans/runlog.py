"""The run log of the daily job: which days ran, how, and which still need a run.

A log row is one attempt at one day: run_id, ds, attempt, started_at, ended_at, state, rows_written,
failed_pages. A day is done when some attempt has state 'success' (any case) and no failed page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.plans.daily import day_range


def _is_success(state):
    return F.lower(state) == "success"


def latest_state(runs: DataFrame) -> DataFrame:
    """Per day: runs, the latest attempt (by started_at, ties by larger run_id) with its state in
    lower case, rows_written and failed_pages, and whether the day is done."""
    done = _is_success(F.col("state")) & (F.col("failed_pages") == 0)
    return runs.groupBy("ds").agg(
        F.count(F.lit(1)).alias("runs"),
        F.max_by(
            F.struct("run_id", "state", "rows_written", "failed_pages"), F.struct("started_at", "run_id")
        ).alias("last"),
        F.max(F.coalesce(done, F.lit(False))).alias("done"),
    ).select(
        "ds", "runs", F.col("last.run_id").alias("latest_run_id"), F.lower("last.state").alias("state"),
        F.col("last.rows_written").alias("rows_written"), F.col("last.failed_pages").alias("failed_pages"), "done",
    )


def missing_days(spark: SparkSession, runs: DataFrame, start, end) -> DataFrame:
    """Days of the inclusive range that are not done, with the reason: 'never_run', 'running' (the
    latest attempt is still running), 'failed' (no successful attempt) or 'incomplete' (succeeded
    only with failed pages or an unknown count). A reversed range is rejected."""
    days = day_range(start, end)
    span = spark.createDataFrame([(str(d),) for d in days], "ds STRING").select(F.col("ds").cast("date"))
    per_day = runs.where(F.col("ds").between(str(days[0]), str(days[-1]))).groupBy("ds").agg(
        F.max_by(F.lower("state"), F.struct("started_at", "run_id")).alias("latest"),
        F.max(F.coalesce(_is_success(F.col("state")), F.lit(False))).alias("any_success"),
        F.max(F.coalesce(_is_success(F.col("state")) & (F.col("failed_pages") == 0), F.lit(False))).alias("done"),
    )
    j = span.join(per_day, "ds", "left")
    reason = (
        F.when(F.col("latest").isNull() & F.col("done").isNull(), F.lit("never_run"))
        .when(F.col("latest") == "running", F.lit("running"))
        .when(~F.col("any_success"), F.lit("failed"))
        .otherwise(F.lit("incomplete"))
    )
    return j.where(F.col("done").isNull() | ~F.col("done")).select("ds", reason.alias("reason"))
