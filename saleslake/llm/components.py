"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.llm.storage import Scratch


def connected_components(links: DataFrame, scratch: Scratch, name: str = "links") -> DataFrame:
    """(node, root) for every node of ``links`` (a, b: long): root is the smallest node reachable, itself included.

    Each round rewires every link towards the smallest known neighbour, first from the larger
    neighbours of a node and then from the smaller ones, until all components are stars. Minima are
    pre-aggregated before the shuffle and joined back; adaptive execution splits a node with very many
    links over several tasks there. Rounds grow with the logarithm of the component size. All joins shuffle both
    sides: written links are compressed, so they would pass for small enough to be copied through the driver.
    """
    edges = scratch.save(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), f"{name}-0")
    state = _state(edges)
    for turn in range(1, 100):
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("hub"), F.least("a", "m").alias("m")).hint("merge")
        large = edges.join(least, edges.b == least.hub).select("a", F.col("m").alias("b"))
        large = large.union(edges.join(least, edges.a == least.hub).select("a", F.col("m").alias("b"))).where("a != b").distinct()
        large = scratch.save(large, f"{name}-{turn}-large")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least.withColumnRenamed("a", "hub").hint("merge"), F.col("a") == F.col("hub")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        after = scratch.save(small.union(least.select("a", F.col("m").alias("b"))).where("a != b").distinct(), f"{name}-{turn}")
        scratch.drop(f"{name}-{turn}-large")
        before, state = state, _state(after)
        scratch.drop(f"{name}-{turn - 1}")
        edges = after
        if state == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())


def _state(edges: DataFrame) -> tuple:
    """Count and order-free checksum of the links, to see whether a round changed any."""
    return tuple(edges.select(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a").cast("decimal(20,0)"))).first())
