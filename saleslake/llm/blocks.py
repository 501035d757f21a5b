"""A set of queries held against all rows of a table, both in blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.sources.tables import shuffle_partitions


def against_all(rows: DataFrame, key: str, queries: DataFrame) -> DataFrame:
    """Every row of ``rows`` beside every row of ``queries``; a row of either holds a whole block.

    The rows are dealt over the tasks by ``key`` and move once. The queries are copied to each task, where
    the join streams them from disk if they don't fit, so neither side has to fit in memory.
    """
    parts = shuffle_partitions(rows.sparkSession)
    dealt = rows.withColumn("part", F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")).repartition(parts, "part")
    copied = queries.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).repartition(parts, "part")
    # Planned by size, the copies could pass for the few rows they come from and be broadcast.
    return dealt.join(copied.hint("merge"), "part").drop("part")
