"""Raw zone → staged Avro: every raw file judged by layout, every record by the sales schema.

One pass parses the files and keeps the parsed table (memory, spilling to disk; a lost executor's
share is recomputed from the short lineage); the audit, the staged Avro and the quarantine are then
written from it, so no file is parsed twice. Days present in the run are replaced (dynamic
partition overwrite); other days stay as they are.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark import StorageLevel

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.functions.conform import with_conformance
from saleslake.functions.jsonparse import with_json_value
from saleslake.functions.paths import base_name, staged_file_name
from saleslake.plans.layout import Zones
from saleslake.schemas import SALES_FIELDS
from saleslake.sources.avro import clear_partition, read_sales_avro, write_sales_avro
from saleslake.sources.rawzone import file_audit, file_records, with_layout
from saleslake.sources.tables import rebalance


@dataclass
class Staged:
    """What a staging run wrote, read back: valid records, quarantined records and the file audit."""

    records: DataFrame
    quarantine: DataFrame
    audit: DataFrame
    per_day: DataFrame


def _require(value, what: str):
    if value is None or (isinstance(value, (str, list, tuple, set)) and len(value) == 0):
        raise ValueError(f"{what} is required")


def raw_to_staging(spark: SparkSession, raw_files: DataFrame, zones: Zones,
                   days: list[_dt.date] | None = None) -> Staged:
    """Stage the raw files (``file_path, ds, content``) of ``days`` (all days when None).

    Writes staged Avro per day to ``zones.stg``, records that break the sales schema with their file,
    position and reason to ``zones.quarantine``, and per-file layout and record counts (unreadable
    files included) to ``zones.audit``.
    """
    _require(zones.raw, "raw root")
    _require(zones.stg, "staging root")
    files = raw_files.select("file_path", "ds", "content")
    if days is not None:
        files = files.where(F.col("ds").isin([str(d) for d in days]))
    laid = with_layout(files).persist(StorageLevel.MEMORY_AND_DISK)
    audit = file_audit(laid).select("ds", "file_path", "layout", "records", staged_file_name(F.col("file_path")).alias("staged_name"))
    recs = file_records(laid).select(
        "ds", "file_path", F.col("pos").cast("int").alias("pos"), F.to_json("v").alias("record"), "v"
    )
    staged = _stage(spark, audit, recs, zones)
    laid.unpersist()
    return staged


def landed_to_staging(spark: SparkSession, lines: DataFrame, zones: Zones) -> Staged:
    """Stage landed JSON Lines (``file_path, ds, record``), one record per line as the extract wrote them.

    A line is one record whatever it holds: a record that is itself an array is one invalid record. Large
    files are split over tasks, so a quarantined record is named by its file and text, without a position.
    """
    _require(zones.stg, "staging root")
    parsed = with_json_value(lines, "record", "v").persist(StorageLevel.MEMORY_AND_DISK)
    written = F.trim("record") != ""
    audit = parsed.groupBy("ds", "file_path").agg(F.count(F.when(written, 1)).alias("records")).select(
        "ds", "file_path", F.when(F.col("records") > 0, F.lit("lines")).otherwise(F.lit("empty")).alias("layout"),
        "records", staged_file_name(F.col("file_path")).alias("staged_name"),
    )
    staged = _stage(spark, audit, parsed.where(written).select("ds", "file_path", F.lit(None).cast("int").alias("pos"), "record", "v"), zones)
    parsed.unpersist()
    return staged


def _stage(spark: SparkSession, audit: DataFrame, recs: DataFrame, zones: Zones) -> Staged:
    """Write the audit, the valid records and the quarantine of the days in ``audit``, and read them back."""
    rebalance(audit, "ds").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("ds").parquet(zones.audit)
    judged = with_conformance(recs, "v").select(
        "ds", "file_path", "pos", "record", "c.valid", "c.reason", *[F.col("c." + n).alias(n) for n in SALES_FIELDS]
    )
    judged = judged.drop("v").persist(StorageLevel.MEMORY_AND_DISK)

    valid = judged.where(F.col("valid"))
    write_sales_avro(rebalance(valid.select("ds", *SALES_FIELDS), "ds"), zones.stg, ["ds"])
    (
        rebalance(judged.where(~F.col("valid")).select("ds", "file_path", "pos", "record", "reason"), "ds")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("ds").parquet(zones.quarantine)
    )

    # One row per day of the run (a list bounded by the days run), taken while the parse is cached.
    day_rows = audit.select("ds").distinct().join(
        judged.groupBy("ds").agg(
            F.count(F.when(F.col("valid"), 1)).alias("records_staged"),
            F.count(F.when(~F.col("valid"), 1)).alias("records_rejected"),
        ),
        "ds", "left",
    ).fillna(0, ["records_staged", "records_rejected"]).collect()
    per_day = spark.createDataFrame(
        [(str(r.ds), r.records_staged, r.records_rejected) for r in day_rows],
        "ds STRING, records_staged BIGINT, records_rejected BIGINT",
    ).select(F.col("ds").cast("date"), "records_staged", "records_rejected")
    # A partition without rows in this run would keep what an earlier run wrote.
    for r in day_rows:
        if r.records_staged == 0:
            clear_partition(spark, f"{zones.stg}/ds={r.ds}")
        if r.records_rejected == 0:
            clear_partition(spark, f"{zones.quarantine}/ds={r.ds}")
    judged.unpersist()

    # The days are known here, so only their partitions are read.
    of_run = F.col("ds").isin([r.ds for r in day_rows])
    quarantined = "file_path STRING, pos INT, record STRING, reason STRING, ds DATE"
    audited = "file_path STRING, layout STRING, records BIGINT, staged_name STRING, ds DATE"
    return Staged(
        read_sales_avro(spark, zones.stg, "ds DATE").where(of_run).select("ds", *SALES_FIELDS),
        spark.read.schema(quarantined).parquet(zones.quarantine).where(of_run),
        spark.read.schema(audited).parquet(zones.audit).where(of_run),
        per_day,
    )


def avro_roundtrip(spark: SparkSession, staged: DataFrame, folder: str) -> DataFrame:
    """Write staged records (ds plus the four fields) as Avro per ds and read them back with the same
    reader schema."""
    write_sales_avro(staged.select("ds", *SALES_FIELDS), folder, ["ds"])
    return read_sales_avro(spark, folder, "ds DATE").select("ds", *SALES_FIELDS)


__all__ = ["Staged", "raw_to_staging", "avro_roundtrip", "base_name"]
