"""Near-duplicate documents by SimHash, with candidate fingerprints found through the Golay code.

A document's 64-bit fingerprint is the bitwise majority over the hashes of its word shingles, so
similar texts differ in few bits. To find all fingerprints within four bits of each other without
comparing all pairs, each fingerprint is cut into three segments of at most 23 bits. The binary
Golay code covers the 23-bit words perfectly; the indices of all codewords within four bits of a
segment (one or six) have the property that two segments at most two bits apart share an index.
Four differing bits leave at most two in the two best segments together, so equal index pairs of
two segments are a complete set of candidates, and every candidate is verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.llm.components import connected_components
from saleslake.llm.storage import Scratch, folded

MAX_DISTANCE = 4
#: Bit offset and width of the segments of a fingerprint.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Generator polynomial of the binary Golay code: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GOLAY = 0b101011100011


def fingerprint(text: str | None, shingle_words: int = 4, seed: int = 42) -> int:
    """Bitwise majority of the XXH64 hashes of the word shingles; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[:n].tolist()
    stops = ends[min(shingle_words, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], seed) for a, b in zip(starts, stops)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, 1 << 16):
        bits = np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
    return int(sum(1 << b for b in np.flatnonzero(2 * ones > n).tolist()))


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """doc_id and its 64-bit fingerprint as a (signed) long, for every document; a null text counts as empty."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(values.view(np.int64))], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(compute, "doc_id long, bits long")


def golay_neighbours() -> np.ndarray:
    """For each of the 2048 syndromes, the error patterns of up to four bits (one or six; padded with the first)."""
    def remainder(word: int) -> int:
        for shift in range(22, 10, -1):
            if word >> shift & 1:
                word ^= GOLAY << (shift - 11)
        return word

    of_bit = [remainder(1 << b) for b in range(23)]
    found: list[list[int]] = [[] for _ in range(2048)]
    for weight in range(5):
        for bits in combinations(range(23), weight):
            syndrome = 0
            for b in bits:
                syndrome ^= of_bit[b]
            found[syndrome].append(sum(1 << b for b in bits))
    return np.array([x + x[:1] * (6 - len(x)) for x in found], np.int64)


def segment_indices(segment: np.ndarray, neighbours: np.ndarray) -> np.ndarray:
    """The Golay codeword indices (12 bits) within four bits of each 23-bit word: six columns, repeats possible."""
    rest = segment.copy()
    for shift in range(22, 10, -1):
        rest ^= (rest >> shift & 1) * (GOLAY << (shift - 11))
    return (segment[:, None] ^ neighbours[rest]) >> 11


def candidate_keys(bits: np.ndarray, neighbours: np.ndarray, probe: bool) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and join keys of fingerprints; a stored and a probing one within four bits share a key.

    Four errors over three segments leave two segments with at most one error each, or 0, 2 and 2.
    In the first case the stored side needs only the nearest codeword of both segments, as the
    other side lists all within four bits. For the second, an error-free segment is taken as it is
    and joined with any index that the next segment has in common.
    """
    unsigned = bits.view(np.uint64)
    words = [(unsigned >> np.uint64(at) & np.uint64((1 << n) - 1)).astype(np.int64) for at, n in SEGMENTS]
    index = [segment_indices(w, neighbours) for w in words]
    keys = []
    for k, (a, b) in enumerate(combinations(range(3), 2)):
        left, right = (index[a], index[b]) if probe else (index[a][:, :1], index[b][:, :1])
        keys.append((k << 40 | left[:, :, None] << 12 | right[:, None, :]).reshape(len(bits), -1))
        keys.append((k + 3) << 40 | words[k][:, None] << 12 | index[(k + 1) % 3])
    table = np.concatenate(keys, 1)
    table.sort(axis=1)
    first = np.ones(table.shape, bool)
    first[:, 1:] = table[:, 1:] != table[:, :-1]
    return np.nonzero(first)[0], table[first]


def near_fingerprints(classes: DataFrame) -> DataFrame:
    """Every pair (a, b) of different fingerprints in the column ``bits`` that differ in at most ``MAX_DISTANCE`` bits."""
    neighbours = golay_neighbours()

    def keys(probe: bool):
        def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                bits = batch.column(0).to_numpy(zero_copy_only=False)
                for i in range(0, len(bits), 2000):
                    row, key = candidate_keys(bits[i : i + 2000], neighbours, probe)
                    yield pa.record_batch([pa.array(key), pa.array(bits[i : i + 2000][row])], ["key", "bits"])

        return of

    stored = classes.select("bits").mapInArrow(keys(False), "key long, bits long").withColumnRenamed("bits", "a")
    probes = classes.select("bits").mapInArrow(keys(True), "key long, bits long").withColumnRenamed("bits", "b")
    near = (F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_DISTANCE)
    # A fingerprint has dozens of keys. Planned by size, they could pass for the small table they come from and be broadcast.
    return stored.join(probes.hint("merge"), "key").where(near).select("a", "b")


def near_duplicates(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Fingerprint and near-duplicate component of every document.

    Returns doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id reachable over
    links of at most ``MAX_DISTANCE`` differing bits. Equal fingerprints are reduced to one before the
    search, so copies cost nothing there. Null and empty texts have fingerprint zero and are linked
    like any other; rows with a null doc_id keep their place but never name a component while another
    member has an id; repeated rows stay repeated; other columns are ignored; an empty table gives an
    empty result.
    """
    scratch = Scratch(docs.sparkSession, "simhash")
    prints = scratch.save(fingerprints(docs, shingle_words), "fingerprints")
    classes = scratch.save(prints.groupBy("bits").agg(F.min("doc_id").alias("first")), "classes")
    links = near_fingerprints(classes)
    roots = connected_components(links, scratch)
    # As in the search for components, no table that grows with the documents is broadcast.
    grouped = classes.join(roots.hint("merge"), classes.bits == roots.node, "left").select("bits", "first", F.coalesce("root", "bits").alias("root"))
    least = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    named = scratch.save(grouped.join(least.hint("merge"), "root").select("bits", "component_id"), "components")
    return prints.join(named.hint("merge"), "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without near duplicates: exactly one row of each component stays, with all its columns.

    It is the one with the smallest doc_id. Rows are told apart by a key of their own, so of rows that repeat,
    share an id or have none, one stays as well; a row without an id only stays if no other in its component has one.
    """
    scratch = Scratch(docs.sparkSession, "one-of-each")
    rows = scratch.save(folded(docs).withColumn("key", F.monotonically_increasing_id()), "rows")
    found = near_duplicates(rows.select(F.col("key").alias("doc_id"), "text")).select(F.col("doc_id").alias("key"), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
    kept = rows.select("key", "doc_id").join(found, "key").groupBy("component_id").agg(F.min(order)["key"].alias("key"))
    columns = [F.col(c) if c in ("doc_id", "text") else F.col("others")[c].alias(c) for c in docs.columns]
    return rows.join(kept, "key", "left_semi").select(*columns)
