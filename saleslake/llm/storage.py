"""Intermediate tables, written to the folder that all executors share.

A written table survives the loss of executors, cuts the lineage of iterative work and gives the
planner true sizes.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.config import work_dir

REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Readers and Python functions take thousands of rows at a time unless told otherwise, and so does what writes a table before it looks at their size.
ROWS_AT_A_TIME = ("spark.sql.parquet.columnarReaderBatchSize", "spark.sql.execution.arrow.maxRecordsPerBatch")
WATCHED_SIZE = {"parquet.block.size.row.check.min": 1, "parquet.page.size.row.check.min": 1}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for what runs inside; the former ones hold again afterwards."""
    before = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def rows_at_a_time(spark: SparkSession, n: int):
    """For tables whose rows hold megabytes: what runs inside has ``n`` of them in memory at a time."""
    return settings(spark, dict.fromkeys(ROWS_AT_A_TIME, str(n)))


def folded(docs: DataFrame) -> DataFrame:
    """doc_id, text and all other columns as one struct, so their names can't clash with those of a job."""
    others = [docs[c] for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(True).alias("row"), *others).alias("others"))


def unfolded(rows: DataFrame, docs: DataFrame, text: Column) -> DataFrame:
    """The columns of ``docs`` again, with a new text, and n_chars to match it where the table has that column."""
    changed = rows.withColumn("text", text)
    columns = {c: F.col(c) if c in ("doc_id", "text") else F.col("others")[c] for c in docs.columns}
    if "n_chars" in columns:
        columns["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return changed.select(*[column.alias(name) for name, column in columns.items()])


class Scratch:
    """The intermediate tables of one run of a job, in a fresh folder of their own."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.root = spark, work_dir(spark, job)

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as a table of this run and read it back.

        What was shuffled for it is removed at once. Otherwise it stays on the executors' disks until the driver
        happens to collect its garbage, and a job of many steps holds the shuffles of all of them.
        """
        with settings(self.spark, {REMOVE_SHUFFLES: "true"}):
            df.write.options(**WATCHED_SIZE).parquet(f"{self.root}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.root}/{name}")

    def drop(self, name: str) -> None:
        """Remove a table that this run has written and no longer needs."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
