"""Raw files landed again under another name: found by what they hold, and staged once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.plans.layout import Zones
from saleslake.plans.staging import Staged, raw_to_staging
from saleslake.sources.rawzone import json_array_scan


def content_digests(raw_files: DataFrame) -> DataFrame:
    """Per file with records: file_path, records and two sums of record hashes, the same in any order.

    Records are hashed as parsed, so layout, spacing, escapes and the order of keys make no difference. The sums
    count repeats, which an exclusive or would cancel out.
    """
    hashes = [F.sum(F.xxhash64("record", F.lit(salt)).cast("decimal(20,0)")).alias(f"digest_{salt}") for salt in (1, 2)]
    return json_array_scan(raw_files).groupBy("file_path").agg(F.count("*").alias("records"), *hashes)


def relanded_files(raw_files: DataFrame) -> DataFrame:
    """Files that hold the same records as an earlier one: file_path, same_as (the earliest such file) and records.

    ``raw_files`` has file_path, ds, content and modified_at. Files modified at the same time are ordered by path.
    """
    content = ["records", "digest_1", "digest_2"]
    files = content_digests(raw_files).join(raw_files.select("file_path", "modified_at"), "file_path")
    originals = files.groupBy(*content).agg(F.min(F.struct("modified_at", "file_path"))["file_path"].alias("same_as"))
    return files.join(originals, content).where("file_path != same_as").select("file_path", "same_as", "records")


def stage_once(spark: SparkSession, raw_files: DataFrame, zones: Zones) -> tuple[Staged, DataFrame]:
    """Stage all raw files but those landed again; also returns these, as written to the work zone."""
    relanded_files(raw_files).write.mode("overwrite").parquet(f"{zones.work}/relanded")
    again = spark.read.parquet(f"{zones.work}/relanded")
    return raw_to_staging(spark, raw_files.join(again, "file_path", "left_anti"), zones), again
