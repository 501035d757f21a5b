"""The published lake: sales Avro in zero-padded ``year=YYYY/month=MM/day=DD`` partitions of the run
date (never of purchase_date), under ``<root>/<source>/sales/<version>``."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.functions.paths import date_partition_columns, partition_dir
from saleslake.sources.avro import clear_partition, path_exists, read_sales_avro, write_sales_avro

PARTITIONS = ["year", "month", "day"]
PARTITION_DDL = "year STRING, month STRING, day STRING"


def publish(staged: DataFrame, dataset: str) -> None:
    """Write staged records (ds plus the four sales fields) to the lake. Only the day partitions
    present in ``staged`` are replaced. Staged records are read from the day-partitioned staging
    zone, so each task already holds one day's files and writes few files; no shuffle is added."""
    parts = date_partition_columns(F.col("ds"))
    out = staged.select("client", "purchase_date", "product", "price", *[parts[p].alias(p) for p in PARTITIONS])
    write_sales_avro(out, dataset, PARTITIONS)


def clear_days(spark: SparkSession, dataset: str, days: list[_dt.date]) -> None:
    """Empty the partitions of ``days`` (days rerun with no records)."""
    for d in days:
        clear_partition(spark, f"{dataset}/year={d:%Y}/month={d:%m}/day={d:%d}")


def read_lake(spark: SparkSession, dataset: str, start: str | _dt.date | None = None,
              end: str | _dt.date | None = None) -> DataFrame:
    """Published records with ``ds`` from their partition. With ``start`` and ``end`` (inclusive) only
    the partitions of that range are listed and read: the range test is on partition columns alone,
    so it becomes a partition filter."""
    if start is not None and end is not None and str(start) > str(end):
        raise ValueError(f"start {start} is after end {end}")
    df = read_sales_avro(spark, dataset, PARTITION_DDL)
    ds = F.make_date(F.col("year").cast("int"), F.col("month").cast("int"), F.col("day").cast("int"))
    if start is not None:
        df = df.where(ds >= F.lit(str(start)).cast("date"))
    if end is not None:
        df = df.where(ds <= F.lit(str(end)).cast("date"))
    return df.select(ds.alias("ds"), "client", "purchase_date", "product", "price", *PARTITIONS)


def partition_summary(lake: DataFrame) -> DataFrame:
    """Per partition: records (duplicates included) and the price total."""
    return lake.groupBy(*PARTITIONS).agg(
        F.count(F.lit(1)).alias("records"), F.sum("price").cast("bigint").alias("price_total")
    )


def manifest(spark: SparkSession, dataset: str, days: list[_dt.date] | None = None) -> DataFrame:
    """Data files of the lake per partition folder: partition_dir ('year=YYYY/month=MM/day=DD'),
    files and bytes. Only file metadata is read (no file content); zero-byte markers are left out.
    With ``days`` only their partitions are listed. Days or a lake not yet published have no row."""
    folders = [dataset] if days is None else [f"{dataset}/year={d:%Y}/month={d:%m}/day={d:%d}" for d in days]
    folders = [f for f in folders if path_exists(spark, f)]
    if not folders:
        return spark.createDataFrame([], "partition_dir STRING, files BIGINT, bytes BIGINT")
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folders)
        .select(F.col("path"), F.col("length"))
        .where(F.col("length") > 0)
    )
    part = F.regexp_extract("path", r"(year=[0-9]{4}/month=[0-9]{2}/day=[0-9]{2})/[^/]*$", 1)
    return (
        files.select(part.alias("partition_dir"), "length")
        .where(F.col("partition_dir") != "")
        .groupBy("partition_dir")
        .agg(F.count(F.lit(1)).alias("files"), F.sum("length").cast("bigint").alias("bytes"))
    )


def files_per_day(spark: SparkSession, dataset: str, days: list[_dt.date] | None = None) -> DataFrame:
    """(ds, lake_files) from the manifest."""
    m = manifest(spark, dataset, days)
    ds = F.to_date(F.regexp_replace("partition_dir", r"year=([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})", "$1-$2-$3"))
    return m.select(ds.alias("ds"), F.col("files").alias("lake_files"))


__all__ = ["publish", "clear_days", "read_lake", "partition_summary", "manifest", "files_per_day", "partition_dir"]
