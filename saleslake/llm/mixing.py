"""Mixing sources to target weights by Pareto order sampling.

Every source has a target size in words. Whole copies of all its documents are taken while they fit, and
the rest of the target is drawn: documents are ordered by their random odds divided by their odds of being
drawn, and taken in that order until the target is reached. So the size of the sample is fixed, not
random, although documents are drawn with unequal probabilities.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saleslake.llm.storage import Scratch
from saleslake.sources.tables import shuffle_partitions

WORD = r"[^\x20\x09-\x0D]+"
#: Documents whose places in the order are compared one by one, at most about this many for each source.
CELL = 1000


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, copies: int, scratch: Scratch) -> DataFrame:
    """The target of every source of ``sizes`` (source, source_size): source, source_size, target.

    Sources weigh as ``weights`` say, in turn, by code point and null last. A target above ``copies`` times its
    source stops there, and what it leaves is shared again by weight until none is above.
    """
    parts = shuffle_partitions(sizes.sparkSession)
    ordered = sizes.withColumn("last", F.col("source").isNull()).repartitionByRange(parts, "last", "source").sortWithinPartitions("last", "source")
    placed = scratch.save(ordered.select("source", "source_size", F.monotonically_increasing_id().alias("place")), "places")
    part, own = F.shiftright("place", 33), F.col("place").bitwiseAND((1 << 33) - 1)
    # One row for each partition: the number of sources before it.
    counts = placed.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    before = counts.select("part", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    turn = (F.col("before") + own) % len(weights)
    weighted = placed.withColumn("part", part).join(F.broadcast(before), "part").select("source", "source_size", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).cast("double").alias("weight"))
    weighted = scratch.save(weighted.withColumn("most", F.col("source_size") * copies), "weights")
    total = share * (weighted.agg(F.sum("source_size")).first()[0] or 0)
    level, full, known = 0.0, F.lit(False), -1
    while True:
        taken, rest, n = weighted.agg(F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight"))), F.count(F.when(full, 1))).first()
        if n == known or not rest:
            break
        level, known = (total - (taken or 0)) / rest, n
        full = F.col("most") < F.col("weight") * level
    return weighted.select("source", "source_size", F.when(full, F.col("most")).otherwise(F.col("weight") * level).cast("double").alias("target"))


def mix(docs: DataFrame, weights: Sequence[float], share: float = 1.0, copies: int = 2, favour: str | None = None, seed: int = 7) -> DataFrame:
    """How many words of each document a mix takes: doc_id, size, source_size, target and taken.

    ``docs`` has doc_id, text and source. The mix holds ``share`` times all words (at most ``copies`` times),
    dealt to the sources by ``weights``, in turn (see :func:`source_targets`). ``size`` counts a document's words and
    ``taken`` those in the mix, repeats counted. Documents are taken whole, but for one of each source, which gives
    just the first words that reach the target; so a source's words equal its target to the word.

    The column ``favour``, above zero, multiplies a document's odds of being drawn. The same documents and seed
    give the same mix. Null and empty texts have no words and are never taken, documents without a
    source form a source of their own, and every row is drawn by itself, also where ids repeat or are null. Other
    columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "mixing")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    odds = F.col(favour).cast("double") if favour else F.lit(1.0)
    rows = scratch.save(docs.select("doc_id", F.col("source").cast("string").alias("source"), size.alias("size"), odds.alias("favour")), "sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    targets = source_targets(sizes, weights, share, copies, scratch).join(sizes.select(F.col("source").alias("named"), "documents"), F.col("source").eqNullSafe(F.col("named"))).drop("named")
    whole = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    targets = targets.withColumn("whole", whole).withColumn("drawn", F.round("target").cast("long") - F.col("whole") * F.col("source_size"))
    targets = scratch.save(targets.withColumnRenamed("source", "named"), "targets")

    random = (F.xxhash64(F.lit(seed), "doc_id", "size").cast("double") / 2.0**64 + 0.5) * (1 - 2.0**-50) + 2.0**-51
    random_odds = random / (1 - random) / F.col("favour")
    chance = F.greatest(F.col("drawn") / F.greatest("source_size", F.lit(1)), F.lit(1e-9))
    known = rows.join(targets, F.col("source").eqNullSafe(F.col("named"))).drop("named").withColumn("order", random_odds / (chance / (1 - F.least(chance, F.lit(1 - 1e-9)))))
    # The order is cut into cells of some thousand documents, so that no task has to order a whole source.
    cell = F.floor(random_odds / (1 + random_odds) * F.ceil(F.col("documents") / CELL))
    known = scratch.save(known.withColumn("cell", cell), "ordered")
    cells = known.groupBy("source", "cell").agg(F.sum("size").alias("cell_size"))
    before = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.select(F.col("source").alias("named"), F.col("cell").alias("numbered"), F.coalesce(F.sum("cell_size").over(before), F.lit(0)).alias("before"))
    placed = known.join(cells, F.col("source").eqNullSafe(F.col("named")) & (F.col("cell") == F.col("numbered")))
    inside = Window.partitionBy("source", "cell").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("drawn") - F.col("before") - F.coalesce(F.sum("size").over(inside), F.lit(0))
    extra = F.greatest(F.lit(0), F.least("size", left))
    return placed.select("doc_id", "size", "source_size", "target", (F.col("whole") * F.col("size") + extra).cast("long").alias("taken"))
