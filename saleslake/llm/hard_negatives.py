"""Hard negatives for contrastive training: vectors close to an anchor, yet clearly behind a positive example.

Scores are exact integer inner products, found with the method of the Four Russians. The components of
an anchor are taken in groups of eight, and the sum of every subset of a group is worked out once, 256
sums a group. A candidate is stored as bit planes: one byte holds one bit of eight of its components. That
byte is the place of the subset sum to add, so a score takes one lookup for each byte and one shift for
each plane, and no multiplication.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saleslake.llm.blocks import against_all
from saleslake.llm.storage import Scratch

#: Components of all vectors of a block of candidates, and of a block of anchors.
CANDIDATE_BLOCK, ANCHOR_BLOCK = 1 << 20, 1 << 17
#: Anchors and candidates scored at a time, so that tables and sums stay in the processor's cache.
ANCHORS, CANDIDATES = 64, 2048
BLOCK = "least long, width int, ids array<long>, labels array<long>, planes int, bits binary"


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Bytes (plane, group of eight components, row) of whole numbers; the first plane holds the signs."""
    planes = int(max(values.max(initial=0), ~values.min(initial=0))).bit_length() + 1
    return np.stack([np.packbits((values >> p & 1).astype(np.uint8), axis=1, bitorder="little").T for p in reversed(range(planes))])


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Sums (group, subset, anchor) of every subset of each group of eight components."""
    width = -(-anchors.shape[1] // 8) * 8
    padded = np.zeros((len(anchors), width), np.int64)
    padded[:, : anchors.shape[1]] = anchors
    members = np.arange(256)[:, None] >> np.arange(8) & 1
    return np.stack([members @ padded[:, g : g + 8].T for g in range(0, width, 8)])


def inner_products(anchors: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Scores (anchor, candidate) of anchors against candidates given as bit planes."""
    out = np.zeros((len(anchors), bits.shape[2]), np.int64)
    largest = 2.0 ** len(bits) * np.abs(anchors).sum(1, dtype=np.float64).max(initial=0)
    for a in range(0, len(anchors), ANCHORS):
        sums = subset_sums(anchors[a : a + ANCHORS]).astype(np.int32 if largest < 2**31 else np.int64)
        for c in range(0, bits.shape[2], CANDIDATES):
            part = bits[:, :, c : c + CANDIDATES]
            total = np.zeros((part.shape[2], sums.shape[2]), sums.dtype)
            for p, plane in enumerate(part):
                total <<= 1
                for subsets, at in zip(sums, plane):
                    if p:
                        total += subsets[at]
                    else:
                        total -= subsets[at]
            out[a : a + ANCHORS, c : c + CANDIDATES] = total.T
    return out


def highest(scores: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` highest scores, highest first, ties in the order given."""
    among = np.arange(len(scores))
    if len(scores) > n:
        among = np.flatnonzero(scores >= np.partition(scores, len(scores) - n)[len(scores) - n])
    return among[np.argsort(-scores[among], kind="stable")[:n]]


def mine(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90) -> DataFrame:
    """Hard negatives of the rows for which ``anchor`` (on vec_id and label) holds.

    ``vectors`` has vec_id, embedding and label. A component x counts as floor(256 * x), and a row's score is
    its inner product with the anchor; higher scores come first, ties by smaller vec_id. An anchor's positives
    are its first ``positives`` other rows of the same label. For each of them the first ``negatives`` rows of
    other labels are returned whose score lies between ``low`` and ``high`` percent of the positive's:
    anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.

    Rows without an id or label, and vectors that are null or hold null or non-finite components, take no
    part, nor do components too large for scores of 64 bits. Vectors of different lengths are not compared.
    An id that occurs more than once counts as one row, the smallest by label and vector. Other columns are ignored.
    """
    scratch = Scratch(vectors.sparkSession, "hard-negatives")
    scaled = F.transform("embedding", lambda x: x.cast("double") * 256)
    usable = F.forall("scaled", lambda x: x.isNotNull() & (F.abs(x) < 2.0**62) & ~F.isnan(x))
    rows = vectors.where("vec_id is not null and label is not null").select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), scaled.alias("scaled"))
    rows = rows.where(usable).groupBy("vec_id").agg(F.min(F.struct("label", F.transform("scaled", lambda x: F.floor(x)).alias("v"))).alias("row"))
    rows = scratch.save(rows.select("vec_id", "row.*", F.size("row.v").alias("width")).where("width > 0"), "rows")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(held: list[pa.RecordBatch]) -> pa.RecordBatch:
            own = pa.Table.from_batches(held).sort_by("vec_id").combine_chunks()
            width = own["width"][0].as_py()
            bits = bit_planes(own["v"].chunk(0).flatten().to_numpy().reshape(-1, width))
            ids, labels = ([own[c].to_numpy()] for c in ("vec_id", "label"))
            columns = [pa.array([ids[0][0]]), pa.array([width], pa.int32()), pa.array(ids), pa.array(labels), pa.array([len(bits)], pa.int32()), pa.array([bits.tobytes()])]
            return pa.record_batch(columns, ["least", "width", "ids", "labels", "planes", "bits"])

        held: dict[int, list[pa.RecordBatch]] = {}
        for batch in batches:
            widths = batch.column("width").to_numpy()
            for width in np.unique(widths).tolist():
                own = batch.filter(pa.array(widths == width))
                size = max(1, CANDIDATE_BLOCK // width)
                for i in range(0, len(own), size):
                    part = own.slice(i, size)
                    if sum(map(len, held.get(width, []))) + len(part) > size:
                        yield block(held.pop(width))
                    held.setdefault(width, []).append(part)
        for parts in held.values():
            yield block(parts)

    def anchor_blocks(anchors: DataFrame) -> DataFrame:
        """Anchors of one length, a bounded number in each row."""
        components = anchors.agg(F.sum("width")).first()[0] or 0
        block = F.pmod(F.xxhash64("vec_id"), F.lit(components // ANCHOR_BLOCK + 1))
        return anchors.groupBy(F.col("width").alias("anchor_width"), block.alias("block")).agg(F.collect_list(F.struct("vec_id", "label", "v", "found")).alias("anchors")).drop("block")

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Ids, labels and bits of a block of candidates with ids, labels, values and positives of one of anchors."""
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                if row["width"].as_py() != row["anchor_width"].as_py():
                    continue
                width, anchors = row["width"].as_py(), row["anchors"].values
                ids, labels = row["ids"].values.to_numpy(), row["labels"].values.to_numpy()
                bits = np.frombuffer(row["bits"].as_py(), np.uint8).reshape(row["planes"].as_py(), -1, len(ids))
                own = [anchors.field(c).to_numpy() for c in ("vec_id", "label")]
                yield ids, labels, bits, *own, anchors.field("v").flatten().to_numpy().reshape(-1, width), anchors.field("found")

    def find_positives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, labels, bits, anchor_ids, anchor_labels, values, _ in unpacked(batches):
            for label in np.intersect1d(labels, anchor_labels):
                same, own = np.flatnonzero(labels == label), np.flatnonzero(anchor_labels == label)
                for a, scores in zip(own, inner_products(values[own], np.ascontiguousarray(bits[:, :, same]))):
                    others = ids[same] != anchor_ids[a]
                    best = highest(scores[others], positives)
                    yield pa.record_batch([pa.array(np.full(len(best), anchor_ids[a])), pa.array(ids[same][others][best]), pa.array(scores[others][best])], ["anchor_id", "positive_id", "positive_score"])

    def find_negatives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, labels, bits, anchor_ids, anchor_labels, values, found in unpacked(batches):
            for a, scores in enumerate(inner_products(values, bits)):
                others = np.flatnonzero(labels != anchor_labels[a])
                for positive in found[a].as_py():
                    score = positive["positive_score"]
                    near = others[(scores[others] >= -(-low * score // 100)) & (scores[others] <= high * score // 100)]
                    best = near[highest(scores[near], negatives)]
                    n = len(best)
                    columns = [np.full(n, anchor_ids[a]), np.full(n, positive["positive_id"]), np.full(n, score), ids[best], scores[best]]
                    yield pa.record_batch([pa.array(c) for c in columns], ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    def ranked(found: DataFrame, keys: list[str], score: str, other: str, n: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(score), other)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)

    candidates = scratch.save(rows.mapInArrow(pack, BLOCK), "candidates")
    anchors = rows.where(anchor)
    empty = F.array().cast("array<struct<positive_id: long, positive_score: long>>")
    blocks = scratch.save(anchor_blocks(anchors.withColumn("found", empty)), "anchors")
    found = against_all(candidates, "least", blocks).mapInArrow(find_positives, "anchor_id long, positive_id long, positive_score long")
    found = ranked(found, ["anchor_id"], "positive_score", "positive_id", positives)
    found = found.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("found"))
    blocks = scratch.save(anchor_blocks(scratch.save(anchors.join(found, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"), "positives")), "anchors-with-positives")
    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    found = against_all(candidates, "least", blocks).mapInArrow(find_negatives, schema)
    found = ranked(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
