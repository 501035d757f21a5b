"""Joins that split hot keys off before the shuffle.

When one key holds a large share of the big side (one copy takes a tenth of all rentals), a shuffle
join sends all of that key's rows to one task. Here the hot keys are found first with one partial
aggregation of the key column (each map task sends one count per key), and their rows are joined to
a broadcast of just those keys' rows of the small side; the other rows take the ordinary shuffle
join. A key is hot when it holds at least ``share`` of the rows, so there are at most 1 / ``share``
hot keys, and the broadcast is bounded by that many keys' rows of the small side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_keys(df: DataFrame, key: str, share: float = 0.01) -> list:
    """Keys holding at least ``share`` of the rows of ``df`` (at most 1 / share of them)."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    if not total:
        return []
    return [r[0] for r in counts.where(F.col("n") >= F.lit(share * total)).select(key).collect()]


def join_splitting_hot_keys(big: DataFrame, small: DataFrame, key: str, hot: list, how: str = "inner") -> DataFrame:
    """``big`` joined to ``small`` on ``key`` (inner or left), the rows of ``hot`` keys joined
    through a broadcast of their ``small`` rows. ``small`` should hold few rows per key."""
    if not hot:
        return big.join(small, key, how)
    is_hot = F.col(key).isin(hot)
    hot_part = big.where(is_hot).join(F.broadcast(small.where(is_hot)), key, how)
    cold_part = big.where(~is_hot | F.col(key).isNull()).join(small, key, how)
    return hot_part.unionByName(cold_part)
