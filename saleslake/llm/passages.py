"""Passages that repeat across documents, exactly or nearly, found through compact windows.

Each word shingle gets a hash value from several functions. In the Cartesian tree of a document's
values, the node at one position stands for all stretches of text whose smallest value lies there;
together they form one compact window. Two near-duplicate passages have the same smallest shingle
under most functions, so windows are joined on it, and where enough functions agree the shingles of
both passages are compared.

A window is first compared with the first document that has its smallest shingle. That document may
only share a phrase, or a passage too different to count. What it leaves unexplained is looked up again
by finer keys: the smallest shingles of several functions together, and the whole passage. The last one
is certain to find exact repeats, whatever other documents hold.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from saleslake.llm.storage import Scratch, folded, unfolded

SHINGLE_WORDS = 5
PASSAGE_WORDS = 50
SIMILARITY = 0.8
FUNCTIONS = 4
#: Functions that must agree somewhere on two documents before their passages are compared.
AGREEING = 2
#: Words of a batch handled at once.
BATCH_WORDS = 1 << 19
WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def shingles(text: str | None) -> np.ndarray:
    """64-bit hashes of the shingles of a text, by word position; ASCII letters count as lower case."""
    words = (text or "").encode().lower().split()
    codes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    n = len(codes) - SHINGLE_WORDS + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(SHINGLE_WORDS):
        out = (out ^ codes[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def nearest_smaller(values: np.ndarray, or_equal: bool) -> np.ndarray:
    """For every position the nearest one before it with a smaller (or equal) value; values[0] must be the least."""
    before = np.arange(-1, len(values) - 1)
    before[0] = 0
    open_ = np.arange(1, len(values))
    while len(open_):
        at = before[open_]
        open_ = open_[(values[at] > values[open_]) if or_equal else (values[at] >= values[open_])]
        open_ = open_[before[open_] > 0]
        before[open_] = before[before[open_]]
    return before


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Positions that hold the least value of some stretch ``width`` long."""
    def spread(x: np.ndarray, best: np.ufunc) -> np.ndarray:
        size = 1
        while 2 * size <= width:
            x, size = best(x[:-size], x[size:]), 2 * size
        return best(x[: len(x) - width + size], x[width - size :])

    edge = np.zeros(width - 1, values.dtype)
    return np.flatnonzero(spread(spread(np.concatenate((edge, values, edge)), np.minimum), np.maximum) == values)


def compact_windows(hashes: list[np.ndarray], width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For every function: document number, shingle hash, start and stop of each window at least ``width`` shingles long.

    The stretch kept of a window is what one passage of that width around its smallest value can reach.
    """
    sizes = np.array([len(h) for h in hashes])
    starts = np.concatenate(([0], np.cumsum(sizes + 1)))
    joined = np.zeros(starts[-1] + 1, np.uint64)
    inside = np.ones(len(joined), bool)
    inside[starts] = False  # a least value between documents ends every window
    joined[inside] = np.concatenate(hashes) if len(hashes) else []
    doc = np.repeat(np.arange(len(sizes)), sizes + 1)
    for f in range(FUNCTIONS):
        mixed = (joined ^ np.uint64(f * 0x632BE59BD9B4E019 % 2**64)) * np.uint64(0xD6E8FEB86659FD93)
        values = np.where(inside, (mixed >> np.uint64(33)).astype(np.int64) + 1, 0)
        # Only these can have a window that wide, and so can the smaller values next to them: the tree needs no others.
        node = window_minima(values, width)
        left = node[nearest_smaller(values[node], or_equal=True)]
        right = node[len(node) - 1 - nearest_smaller(values[node][::-1], or_equal=False)[::-1]]
        wide = inside[node] & (right - left > width)
        at, left, right = node[wide], left[wide], right[wide]
        origin = starts[doc[at]] + 1
        yield f, doc[at], joined[at], np.maximum(left + 1, at - width + 1) - origin, np.minimum(right, at + width) - origin


def finer_keys(own: np.ndarray, key: np.ndarray, start: np.ndarray, stop: np.ndarray, width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Keys, starts and stops for the passages of documents, from their shingles, one after the other, and some of their compact windows.

    A passage of ``width`` shingles lies in one window of each function. It gets a key for every choice of at
    least ``AGREEING`` functions whose windows are given, and one for all its shingles if every function's is.
    """
    lengths = stop - start - width + 1
    at = np.repeat(start - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
    least = np.zeros((FUNCTIONS, len(own) - width + 1), np.uint64)
    least[np.repeat(key & (FUNCTIONS - 1), lengths), at] = np.repeat(key.view(np.uint64), lengths)
    given = least != 0
    for chosen in range(1 << FUNCTIONS):
        functions = [f for f in range(FUNCTIONS) if chosen >> f & 1]
        if len(functions) < AGREEING or not (both := given[functions].all(0)).any():
            continue
        mixed = np.zeros(least.shape[1], np.uint64)
        for f in functions:
            mixed = (mixed ^ least[f]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        mixed[~both] = 0
        borders = np.concatenate(([0], np.flatnonzero(mixed[1:] != mixed[:-1]) + 1, [len(mixed)]))
        used = both[borders[:-1]]
        yield mixed[borders[:-1]][used], borders[:-1][used], borders[1:][used] + width - 1
    if len(at := np.flatnonzero(given.all(0))):
        # A polynomial over the shingles, modulo 2^64; odd factors have an inverse there.
        factor = 0xD6E8FEB86659FD93
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(own * np.cumprod(np.full(len(own), factor, np.uint64)))))
        back = np.cumprod(np.full(len(own), pow(factor, -1, 2**64), np.uint64))
        yield (total[at + width] - total[at]) * back[at], at, at + width


def repeated_spans(matched: np.ndarray, width: int) -> list[tuple[int, int, float]]:
    """Stretches (start, stop, share matched) covered by runs of ``width`` shingles of which enough are matched."""
    matched = np.unique(matched)
    low = int(matched[0])
    flags = np.zeros(max(int(matched[-1]) - low + 1, width), np.int64)
    flags[matched - low] = 1
    total = np.concatenate(([0], np.cumsum(flags)))
    good = np.flatnonzero(total[width:] - total[:-width] >= SIMILARITY * width)
    spans = []
    for run in np.split(good, np.flatnonzero(np.diff(good) > width) + 1) if len(good) else []:
        used = np.flatnonzero(flags[run[0] : run[-1] + width]) + run[0]
        spans.append((low + int(used[0]), low + int(used[-1]) + 1, len(used) / float(used[-1] - used[0] + 1)))
    return spans


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of at least about ``PASSAGE_WORDS`` words that an earlier document (by doc_id) has as well.

    Returns doc_id, source_doc_id (the first document with the passage), start_word and end_word (words
    from 0, end exclusive) and similarity, the share of the passage's shingles found in the source. The
    first document's own passage is not listed. Null and short texts have no passages; rows without an id
    are left out; repetition within one document or between rows of one id does not count; other columns
    are ignored.
    """
    scratch = Scratch(docs.sparkSession, "passages")
    width = PASSAGE_WORDS - SHINGLE_WORDS + 1
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush(ids: list[int], hashes: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
            for f, doc, key, start, stop in compact_windows(hashes, width):
                key = (key & ~np.uint64(FUNCTIONS - 1) | np.uint64(f)).view(np.int64)
                columns = [key, np.array(ids, np.int64)[doc], start.astype(np.int32), stop.astype(np.int32)]
                yield pa.record_batch([pa.array(c) for c in columns], ["key", "doc_id", "start", "stop"])

        ids, hashes, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if len(own := shingles(text.as_py())) >= width:
                    ids.append(doc_id)
                    hashes.append(own)
                    held += len(own)
                if held > BATCH_WORDS:
                    yield from flush(ids, hashes)
                    ids, hashes, held = [], [], 0
        if ids:
            yield from flush(ids, hashes)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The shingles of each document inside the stretches asked for, and where they stand."""
        for batch in batches:
            ids, sources, parts, places = [], [], [], []
            for doc_id, text, asked in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("asked")):
                own = shingles(text.as_py()).view(np.int64)
                hits = asked.values
                borders, spans = hits.field("stretches").offsets.to_numpy(), hits.field("stretches").values
                starts, stops = spans.field("start").to_numpy(), np.minimum(spans.field("stop").to_numpy(), len(own))
                for source, a, b in zip(hits.field("source").to_pylist(), borders[:-1], borders[1:]):
                    real = starts[a:b] < len(own)
                    inside = np.bincount(starts[a:b][real], minlength=len(own) + 1) - np.bincount(stops[a:b][real], minlength=len(own) + 1)
                    at = np.flatnonzero(np.cumsum(inside[:-1]) > 0)
                    ids.append(doc_id)
                    sources.append(source)
                    parts.append(own[at])
                    places.append(at.astype(np.int32))
            if ids:
                offsets = pa.array(np.concatenate(([0], np.cumsum([len(x) for x in parts]))).astype(np.int32))
                lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(x))) for x in (parts, places)]
                yield pa.record_batch([pa.array(sources), pa.array(ids), *lists], ["source", "doc_id", "shingles", "places"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The repeated passages of each document, its shingles looked up among those of its source."""
        last, held = None, np.zeros(0, np.int64)
        for batch in batches:
            rows = []
            for source, doc_id, own, at, original in zip(batch.column("source").to_pylist(), batch.column("doc_id").to_pylist(), *(batch.column(c) for c in ("shingles", "places", "original"))):
                if source != last:
                    last, held = source, np.unique(original.values.flatten().to_numpy())
                own = own.values.to_numpy()
                if not len(held) or not len(own):
                    continue
                matched = at.values.to_numpy()[held[np.minimum(np.searchsorted(held, own), len(held) - 1)] == own]
                if len(matched):
                    rows.extend((doc_id, source, start, stop + SHINGLE_WORDS - 1, share) for start, stop, share in repeated_spans(matched, width))
            if rows:
                yield pa.record_batch([pa.array(c) for c in zip(*rows)], ["doc_id", "source_doc_id", "start_word", "end_word", "similarity"])

    def refine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush(ids: list[int], hashes: list[np.ndarray], given: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
            begins = np.cumsum([0, *map(len, hashes)])
            key, start, stop = np.concatenate(given, axis=1)
            moved = np.repeat(begins[:-1], [g.shape[1] for g in given])
            for key, start, stop in finer_keys(np.concatenate(hashes), key, start + moved, stop + moved, width):
                doc = np.searchsorted(begins, start, side="right") - 1
                arrays = [key.view(np.int64), np.array(ids)[doc], (start - begins[doc]).astype(np.int32), (stop - begins[doc]).astype(np.int32)]
                yield pa.record_batch([pa.array(c) for c in arrays], ["key", "doc_id", "start", "stop"])

        ids, hashes, windows, held = [], [], [], 0
        for batch in batches:
            for doc_id, text, given in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("given")):
                own = shingles(text.as_py())
                columns = np.stack([given.values.field(i).to_numpy().astype(np.int64) for i in range(3)])
                # Of rows that share an id, each has its own windows.
                columns = columns[:, columns[2] <= len(own)]
                if columns.shape[1]:
                    ids.append(doc_id)
                    hashes.append(own)
                    windows.append(columns)
                    held += len(own)
                if held > BATCH_WORDS:
                    yield from flush(ids, hashes, windows)
                    ids, hashes, windows, held = [], [], [], 0
        if ids:
            yield from flush(ids, hashes, windows)

    def first_holders(keyed: DataFrame) -> DataFrame:
        """Each key that several documents have, with the first of them."""
        return keyed.groupBy("key").agg(F.min("doc_id").alias("source"), F.max("doc_id").alias("last")).where("source < last").drop("last")

    def compared(hits: DataFrame, name: str) -> DataFrame:
        """The repeated passages among stretches of documents and their sources."""
        asked = hits.groupBy("doc_id").agg(F.collect_list(F.struct("source", "stretches")).alias("asked"))
        spelled = scratch.save(texts.join(asked, "doc_id").mapInArrow(spell, "source long, doc_id long, shingles array<long>, places array<int>"), f"{name}-shingles")
        # One row for each source, but where rows share its id. A source with very many documents is split by the join.
        originals = spelled.where("doc_id = source").groupBy("source").agg(F.collect_list("shingles").alias("original"))
        pairs = spelled.where("doc_id != source").join(originals, "source").select("source", "doc_id", "shingles", "places", "original")
        spans = pairs.mapInArrow(verify, "doc_id long, source_doc_id long, start_word long, end_word long, similarity double").distinct()
        spans = scratch.save(spans, f"{name}-spans")
        scratch.drop(f"{name}-shingles")
        return spans

    found = scratch.save(texts.mapInArrow(windows, "key long, doc_id long, start int, stop int"), "windows")
    shared = scratch.save(found.join(first_holders(found), "key"), "shared")
    scratch.drop("windows")
    # One row for each document and source, and one with itself as source for each source.
    stretches = F.collect_set(F.struct("start", "stop")).alias("stretches")
    hits = shared.groupBy("doc_id", "source").agg(F.count_distinct((F.col("key").bitwiseAND(FUNCTIONS - 1))).alias("agreeing"), stretches)
    hits = scratch.save(hits.where(f"agreeing >= {AGREEING} or doc_id = source").drop("agreeing"), "hits")
    spans = compared(hits, "first")

    known = spans.select(F.col("doc_id").alias("known_id"), "start_word", "end_word")
    explained = (F.col("doc_id") == F.col("known_id")) & (F.col("start") >= F.col("start_word")) & (F.col("stop") + SHINGLE_WORDS - 1 <= F.col("end_word"))
    unexplained = shared.where("doc_id != source").join(known, explained, "left_anti").select("key").distinct()
    given = shared.join(unexplained, "key").groupBy("doc_id").agg(F.collect_list(F.struct("key", "start", "stop")).alias("given"))
    given = given.where(f"size(array_distinct(transform(given, w -> w.key & {FUNCTIONS - 1}))) >= {AGREEING}")
    finer = scratch.save(texts.join(given, "doc_id").mapInArrow(refine, "key long, doc_id long, start int, stop int"), "finer")
    hits = scratch.save(finer.join(first_holders(finer), "key").groupBy("doc_id", "source").agg(stretches), "finer-hits")
    more = compared(hits, "second")
    within = (F.col("doc_id") == F.col("known_id")) & (more.start_word >= known.start_word) & (more.end_word <= known.end_word)
    return spans.union(more.join(known, within, "left_anti"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """The documents with repeated passages cut from all but the first document that has them.

    Every row and column stays; only text changes, and n_chars with it where the table has that column.
    """
    spans = repeated_passages(docs).groupBy(F.col("doc_id").alias("cut_id")).agg(F.collect_list(F.struct("start_word", "end_word")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, spans in zip(batch.column("text"), batch.column("spans")):
                if spans.is_valid and text.is_valid:
                    raw, kept, end = text.as_py().encode(), [], 0
                    places = [m.span() for m in WORD.finditer(raw)]
                    for span in sorted(spans.as_py(), key=lambda s: s["start_word"]):
                        start, stop = places[span["start_word"]][0], places[min(span["end_word"], len(places)) - 1][1]
                        kept.append(raw[end : max(start, end)])
                        end = max(end, stop)
                    texts.append(b"".join([*kept, raw[end:]]).decode())
                else:
                    texts.append(text.as_py())
            yield batch.select(["doc_id", "others"]).append_column("changed", pa.array(texts, pa.string()))

    joined = folded(docs).join(spans, F.col("doc_id") == F.col("cut_id"), "left").select("doc_id", "text", "others", "spans")
    schema = StructType([*joined.select("doc_id", "others").schema, StructField("changed", StringType())])
    return unfolded(joined.mapInArrow(cut, schema), docs, F.col("changed"))
