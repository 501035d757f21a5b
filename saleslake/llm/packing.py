"""Packing of tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.llm.tokens import Encoder, read_vocabulary

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
#: Most documents and bytes of text packed together, on average. No text has more tokens than bytes, so this bounds
#: a group's memory; the padding lies in the last few sequences of each group.
GROUP_DOCS, GROUP_BYTES = 8192, 16 << 20


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every piece: the longest first, each into the first bin with room for it.

    A tournament tree over the bins holds the largest free space below every node, so the first bin
    with room is found by one walk from the root. As many bins as pieces always suffice.
    """
    leaves = 1 << max(0, int(len(lengths) - 1).bit_length())
    free = [capacity] * (2 * leaves)
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        need, node = int(lengths[i]), 1
        while node < leaves:
            node *= 2
            if free[node] < need:
                node += 1
        bins[i], offsets[i] = node - leaves, capacity - free[node]
        free[node] -= need
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
    return bins, offsets


def pack(docs: DataFrame, vocabulary_path: str, capacity: int = 1024, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """Place every token of every document, each document closed by ``end_id``, in sequences of at most ``capacity``.

    A document longer than a sequence is cut into full sequences and a rest. The pieces are dealt into
    random groups, and each group is packed by first-fit decreasing. Returns one row per piece: doc_id,
    start (tokens of its document before it), length, ids_crc32, doc_tokens, sequence_id and offset (its
    place there); ``with_ids`` adds the ids themselves as little-endian unsigned 32-bit numbers.

    Null texts count as empty and give the end token alone. Repeated rows are packed each, null ids are
    kept, other columns are ignored, and an empty table gives no pieces.
    """
    vocabulary = read_vocabulary(vocabulary_path)
    schema = PIECES + (", ids binary" if with_ids else "")
    names = [x.split()[0] for x in schema.split(", ")]
    dealt_names = [*names, "row"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text, row in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                ids = np.append(encoder.ids(text.as_py() or ""), end_id).astype("<u4")
                for at in range(0, len(ids), capacity):
                    piece = ids[at : at + capacity]
                    raw = piece.tobytes()
                    rows.append((doc_id, at, len(piece), zlib.crc32(raw), len(ids), *([raw] if with_ids else []), row))
            if rows:
                columns = zip(*rows)
                yield pa.record_batch([pa.array(c, pa.binary() if n == "ids" else pa.int64()) for n, c in zip(dealt_names, columns)], dealt_names)

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "start", "ids_crc32"], ignore_index=True)
        bins, group["offset"] = first_fit_decreasing(group["length"].to_numpy(), capacity)
        group["sequence_id"] = group["bucket"] * 2**32 + bins
        return group[[*names[:5], "sequence_id", "offset", *names[5:]]]

    n_docs, n_bytes = docs.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    groups = max(1, round(n_docs / GROUP_DOCS), -(-n_bytes // GROUP_BYTES))
    # Dealt by row, so that repeated rows don't meet in one group.
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.monotonically_increasing_id().alias("row"))
    dealt = rows.mapInArrow(cut, schema + ", row long").withColumn("bucket", F.pmod(F.xxhash64("row", "start"), F.lit(groups))).drop("row")
    return dealt.groupBy("bucket").applyInPandas(place, PIECES + ", sequence_id long, offset long" + (", ids binary" if with_ids else ""))
