"""Global dense ranking without moving every row to one task.

A window with no partition would send all rows through a single task. Here the distinct values are
range-partitioned by the sort order and sorted within each partition; ``monotonically_increasing_id``
then numbers each row by its partition (upper bits) and its place in the partition (lower 33 bits).
The per-partition counts (one row per partition) give each partition's offset. The input and the numbered
values are checkpointed to the shared checkpoint folder, so the sampled range boundaries, and with
them the numbering, cannot change if a stage is recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saleslake.config import ensure_checkpoint_dir
from saleslake.sources.tables import shuffle_partitions

_LOW_BITS = (1 << 33) - 1


def dense_rank_desc(df: DataFrame, value: str, rank_name: str = "rank") -> DataFrame:
    """``df`` with ``rank_name``: 1 for its largest ``value``, equal values sharing a rank and the
    next rank following without gaps. ``value`` must not be null."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    # The input is read twice below (its distinct values and the final join); checkpointing it once
    # keeps its upstream joins from running twice.
    df = df.checkpoint()
    ordered = (
        df.select(value).distinct()
        .repartitionByRange(shuffle_partitions(spark), F.desc(value))
        .sortWithinPartitions(F.desc(value))
    )
    numbered = ordered.select(value, F.monotonically_increasing_id().alias("_id")).select(
        value, F.shiftright("_id", 33).alias("pid"), (F.col("_id").bitwiseAND(F.lit(_LOW_BITS)) + 1).alias("local")
    ).checkpoint()
    sizes = numbered.groupBy("pid").agg(F.max("local").alias("n"))
    # One row per range partition: a table bounded by the partition count, so its running sum runs
    # in one task and it is broadcast back.
    offsets = sizes.select(
        "pid", F.coalesce(F.sum("n").over(Window.orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("offset")
    )
    ranks = numbered.join(F.broadcast(offsets), "pid").select(
        value, (F.col("offset") + F.col("local")).cast("int").alias(rank_name)
    )
    return df.join(ranks, value)
