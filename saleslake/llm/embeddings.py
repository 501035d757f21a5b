"""Near-duplicate vectors by cross-polytope hashing with several probes.

A vector is turned by pseudo-random rotations (sign flips and fast Hadamard transforms) and hashed to
the axis it then lies nearest to. Two such axes name a bucket, and every table has rotations of its
own. A vector is stored under its nearest axes and also looked up under the next nearest ones.
Vectors that meet in a bucket are compared exactly; a pair that meets more than once is counted in
the first of its buckets only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.llm.components import connected_components
from saleslake.llm.storage import Scratch

TABLES = 8
#: Vectors of a bucket compared in one task; larger buckets are dealt out as pairs of blocks.
BLOCK = 2048


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of every row; the row length is a power of two."""
    n, half = x.shape[1], 1
    while half < n:
        pairs = x.reshape(len(x), -1, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(x), n)
        half *= 2
    return x / np.sqrt(n)


def buckets(x: np.ndarray, tables: int = TABLES) -> np.ndarray:
    """Bucket numbers (row, table, 3): the home bucket first, then one with the second nearest axis of either rotation."""
    width = max(2, 1 << (x.shape[1] - 1).bit_length())
    padded = np.zeros((len(x), width))
    padded[:, : x.shape[1]] = x
    random = np.random.default_rng(width)
    out = np.zeros((len(x), tables, 3), np.int64)
    for t in range(tables):
        axes = []
        for _ in range(2):
            y = padded
            for _ in range(3):
                y = hadamard(y * random.choice((-1.0, 1.0), width))
            nearest = np.argpartition(-np.abs(y), 1, axis=1)[:, :2]
            size = np.take_along_axis(np.abs(y), nearest, 1)
            nearest = np.where(size[:, :1] >= size[:, 1:], nearest, nearest[:, ::-1])
            axes.append(2 * nearest + (np.take_along_axis(y, nearest, 1) > 0))
        (a, a2), (b, b2) = axes[0].T, axes[1].T
        out[:, t] = np.stack([a * 2 * width + b, a * 2 * width + b2, a2 * 2 * width + b], 1) * tables + t
    return out


def links_in(x: np.ndarray, home: np.ndarray, bucket: int, split: np.ndarray | None, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of rows at least as similar as ``threshold``, and which of them this bucket is the first to see.

    One of a pair must be at home in the bucket. ``split`` gives the block of each row when only pairs
    between two blocks are wanted.
    """
    a, b = np.nonzero(np.triu(x @ x.T >= threshold, 1))
    wanted = home[a] | home[b]
    if split is not None:
        wanted &= split[a] != split[b]
    a, b = a[wanted], b[wanted]
    first = np.full(len(a), np.iinfo(np.int64).max)
    if len(a):
        codes = buckets(x)
        for t in range(codes.shape[1]):
            for one, other in ((a, b), (b, a)):
                met = codes[one, t, 0]
                shared = (codes[other, t] == met[:, None]).any(1)
                first = np.where(shared, np.minimum(first, met), first)
    return np.stack([a, b], 1), first == bucket


def near_duplicates(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Links and component of every vector by cosine, in double precision.

    ``vectors`` has vec_id and embedding. Returns vec_id, n_links (other vectors at least ``threshold``
    similar), component_id (the smallest vec_id reachable over links) and kept (whether it is that one).
    Null and zero vectors and those with null or non-finite components link with nothing, nor do vectors
    of different lengths. Equal vectors are compared once. An id that occurs more than once counts as one
    vector, the smallest of its rows; rows without an id are left out. Other columns are ignored.
    """
    scratch = Scratch(vectors.sparkSession, "embeddings")
    one = vectors.where("vec_id is not null").groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(F.col("embedding").cast("array<double>")).alias("v"))
    valid = F.expr("coalesce(exists(v, x -> x != 0) and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('Infinity')), false)")
    rows = scratch.save(one.withColumn("valid", valid), "vectors")
    classes = scratch.save(rows.where("valid").groupBy("v").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "classes")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("v").value_lengths().to_numpy(zero_copy_only=False)
            for size in np.unique(sizes):
                own = batch.filter(pa.array(sizes == size))
                for i in range(0, len(own), 4096):
                    part = own.slice(i, 4096)
                    codes = buckets(_matrix(part)).reshape(len(part), -1)
                    out = part.take(pa.array(np.repeat(np.arange(len(part)), codes.shape[1])))
                    home = np.tile(np.arange(codes.shape[1]) % 3 == 0, len(part))
                    yield pa.record_batch([pa.array(codes.ravel()), pa.array(home), *out.columns], ["bucket", "home", *out.schema.names])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _runs(batches, ["size", "bucket", "low", "high"]):
            if len(run) < 2:
                continue
            node, copies = run.column("node").to_numpy(), run.column("copies").to_numpy()
            low, high, block = (run.column(c).to_numpy() for c in ("low", "high", "block"))
            pairs, own = links_in(_matrix(run), run.column("home").to_numpy(zero_copy_only=False), run.column("bucket")[0].as_py(), block if low[0] != high[0] else None, threshold)
            if not len(pairs):
                continue
            (a, b), links = pairs.T, np.zeros(len(run), np.int64)
            np.add.at(links, a[own], copies[b[own]])
            np.add.at(links, b[own], copies[a[own]])
            root, before = node.copy(), None
            while before is None or (before != root).any():  # a star to the smallest node stands for all pairs
                before = root.copy()
                np.minimum.at(root, a, before[b])
                np.minimum.at(root, b, before[a])
            used = np.unique(pairs)
            yield pa.record_batch([pa.array(node[used]), pa.array(root[used]), pa.array(links[used])], ["node", "root", "links"])

    placed = classes.mapInArrow(place, "bucket long, home boolean, v array<double>, node long, copies long").withColumn("size", F.size("v"))
    placed = scratch.save(placed, "placed")
    large = placed.groupBy("size", "bucket").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")).where("blocks > 1")
    dealt = placed.join(large, ["size", "bucket"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("node"), "blocks")).withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
    dealt = dealt.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")).drop("blocks", "other")
    order = ["size", "bucket", "low", "high"]
    found = scratch.save(dealt.repartition(*order).sortWithinPartitions(*order).mapInArrow(compare, "node long, root long, links long"), "found")
    roots = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")), scratch).withColumnRenamed("root", "component_id")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = classes.join(links, "node", "left").join(roots, "node", "left")
    known = known.select("v", F.expr("coalesce(links, 0) + copies - 1").alias("n_links"), F.coalesce("component_id", "node").alias("component_id"))
    linked = rows.where("valid").join(scratch.save(known, "known"), "v").select("vec_id", "n_links", "component_id")
    alone = rows.where("not valid").select("vec_id", F.lit(0).cast("long"), "vec_id")
    return linked.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The vectors of a batch, all of one length, scaled to length 1."""
    x = np.stack(batch.column("v").to_numpy(zero_copy_only=False)).astype(np.float64)
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """Consecutive rows with equal keys, also across batches."""
    rest = None
    for batch in batches:
        if rest is not None:
            batch = pa.Table.from_batches([rest, batch]).combine_chunks().to_batches()[0]
        if not len(batch):
            continue
        key = np.stack([batch.column(k).to_numpy() for k in keys], 1)
        starts = [0, *(np.flatnonzero((key[1:] != key[:-1]).any(1)) + 1).tolist(), len(batch)]
        for a, b in zip(starts[:-2], starts[1:-1]):
            yield batch.slice(a, b - a)
        rest = batch.slice(starts[-2])
    if rest is not None:
        yield rest
