"""Ranked search of documents by words, with bounds for pairs of words.

The index is a table of segments. A segment holds the posting lists of some thousand documents: for each
term the documents with it and how often it occurs there. For a set of queries the lists of their terms
are turned into scores, and for pairs of terms that queries hold together their lists are intersected
once, to store the highest score that both terms reach in one document.

A query is then answered term by term, the highest bounds first. Two terms rarely peak in the same
document, so the bound of a pair is lower than the sum of both maxima. Once what is left can't lift a new
document among the best, only documents already seen are looked up in the remaining lists, and
those fall out as soon as they can't get there either (MaxScore).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saleslake.llm.blocks import against_all
from saleslake.llm.storage import Scratch, rows_at_a_time

#: ASCII letters in lower case and digits; characters beyond ASCII belong to terms as well, the rest parts them.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Bytes of text and number of documents that make a segment.
SEGMENT_BYTES, SEGMENT_DOCS = 16 << 20, 1 << 16
#: Queries answered together.
QUERY_BLOCK = 256
#: Documents and their lengths in terms; terms, the sizes of their lists, and the lists one after the other.
SEGMENT = "doc_ids array<long>, lengths array<long>, terms array<binary>, sizes array<int>, places array<int>, counts array<int>"
#: Terms and weights of a block of queries; pairs of these terms; the queries, each as a list of pairs.
QUERIES = "n_docs long, n_terms long, asked array<binary>, weights array<long>, firsts array<int>, seconds array<int>, item_ids array<long>, units array<array<int>>"
#: What a segment has for a block of queries: lists with scores in place of counts, and a bound for every pair.
SCORED = "doc_ids array<long>, starts array<long>, places array<int>, scores array<long>, firsts array<int>, seconds array<int>, bounds array<long>, item_ids array<long>, units array<array<int>>"


def terms(text: Column) -> Column:
    """The distinct terms of a text."""
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.array_distinct(F.regexp_extract_all(F.translate(text, letters, letters.lower()), F.lit(TERM), F.lit(0)))


def segment(doc_ids: list[int], texts: list[bytes]) -> pa.RecordBatch:
    """Posting lists of some documents, in ascending order of doc_id."""
    order = np.argsort(np.array(doc_ids), kind="stable")
    words = pc.ascii_split_whitespace(pa.array([texts[i].translate(TERM_BYTES) for i in order], pa.string()))
    text_of = np.repeat(np.arange(len(order)), np.diff(words.offsets.to_numpy()))
    real = pc.not_equal(words.flatten(), "")
    coded, text_of = words.flatten().filter(real).dictionary_encode(), text_of[real.to_numpy(zero_copy_only=False)]
    postings, counts = np.unique(coded.indices.to_numpy().astype(np.int64) * len(order) + text_of, return_counts=True)
    of_term, places = np.divmod(postings, len(order))
    return _row({
        "doc_ids": np.array(doc_ids, np.int64)[order], "lengths": np.bincount(text_of, minlength=len(order)),
        "terms": coded.dictionary.cast(pa.binary()), "sizes": np.bincount(of_term, minlength=len(coded.dictionary)).astype(np.int32),
        "places": places.astype(np.int32), "counts": counts.astype(np.int32),
    })


def _row(lists: dict[str, pa.Array | np.ndarray]) -> pa.RecordBatch:
    """One row of lists."""
    return pa.record_batch([pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), pa.array(c)) for c in lists.values()], list(lists))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The rows of all batches, each value a number or an array."""
    for batch in batches:
        for i in range(len(batch)):
            yield {name: getattr(value := column[i], "values", value) for name, column in zip(batch.schema.names, batch.columns)}


def build_index(docs: DataFrame) -> DataFrame:
    """An index of doc_id and text, one row for each segment; write it to a table before searching it.

    Every document gets a place, those with a null or empty text with no terms. Rows without an id are
    left out, rows that share an id are separate documents, and other columns are ignored.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                ids.append(doc_id)
                texts.append(text.as_py() or b"")
                size += len(texts[-1])
                if size >= SEGMENT_BYTES or len(ids) >= SEGMENT_DOCS:
                    yield segment(ids, texts)
                    ids, texts, size = [], [], 0
        if ids:
            yield segment(ids, texts)

    return docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text").mapInArrow(build, SEGMENT)


def weighted_queries(index: DataFrame, items: DataFrame) -> DataFrame:
    """item_id, term and weight for the terms of each item that the index has, with two figures of the corpus."""
    sizes = index.select(F.expr("size(filter(lengths, n -> n > 0))").alias("docs"), F.expr("aggregate(lengths, 0L, (s, n) -> s + n)").alias("terms"))
    n_docs, n_terms = (F.lit(x or 0).cast("long") for x in sizes.agg(F.sum("docs"), F.sum("terms")).first())
    asked = items.where("item_id is not null").select(F.col("item_id").cast("long").alias("item_id"), F.explode(terms(F.col("text")).cast("array<binary>")).alias("term")).distinct()
    listed = index.select(F.explode(F.arrays_zip("terms", "sizes")).alias("list")).select(F.col("list.terms").alias("term"), F.col("list.sizes").alias("size"))
    df = listed.join(asked.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("size").alias("df"))
    weight = F.floor(1000 * F.log((2 * n_docs + 2) / (2 * F.col("df") + 1)))
    return asked.join(df, "term").select("item_id", "term", weight.alias("weight"), n_docs.alias("n_docs"), n_terms.alias("n_terms")).where("weight > 0")


def scored_lists(own: dict, asked: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The lists of a block's terms in a segment: where each starts, and the places and scores of its documents."""
    sizes = own["sizes"].to_numpy()
    at = pc.index_in(asked["asked"], own["terms"]).fill_null(-1).to_numpy()
    n = np.where(at >= 0, sizes[at], 0) if len(sizes) else np.zeros(len(at), np.int64)
    starts = np.concatenate(([0], np.cumsum(n)))
    taken = np.repeat(np.concatenate(([0], np.cumsum(sizes)))[at] - starts[:-1], n) + np.arange(starts[-1])
    places, counts = own["places"].to_numpy()[taken], own["counts"].to_numpy()[taken].astype(np.int64)
    size = 10 + 90 * own["lengths"].to_numpy()[places] * asked["n_docs"].as_py() // asked["n_terms"].as_py()
    return starts, places, np.repeat(asked["weights"].to_numpy(), n) * (1_000_000_000 * counts // (1000 * counts + 8 * size))


def pair_bounds(firsts: np.ndarray, seconds: np.ndarray, starts: np.ndarray, places: np.ndarray, scores: np.ndarray, n_docs: int) -> np.ndarray:
    """The most that each pair of terms adds to a document: the peak of their intersection, or that of one term alone."""
    peaks, one = np.zeros(len(starts) - 1, np.int64), np.zeros(n_docs, np.int64)
    held = np.diff(starts) > 0
    if held.any():
        peaks[held] = np.maximum.reduceat(scores, starts[:-1][held])
    bounds = np.maximum(peaks[firsts], peaks[seconds])
    for i in np.flatnonzero((firsts != seconds) & held[firsts] & held[seconds]):
        (a, a_end), (b, b_end) = starts[firsts[i] : firsts[i] + 2], starts[seconds[i] : seconds[i] + 2]
        one[places[a:a_end]] = scores[a:a_end]
        both = one[places[b:b_end]]
        bounds[i] = max(bounds[i], (both + scores[b:b_end])[both > 0].max(initial=0))
        one[places[a:a_end]] = 0
    return bounds


def best_documents(units: list[list[int]], bounds: np.ndarray, starts: np.ndarray, places: np.ndarray, scores: np.ndarray, n_docs: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the ``n`` best documents for terms given in units of one or two, each with its bound."""
    order = np.argsort(-bounds, kind="stable")
    left = np.concatenate((np.cumsum(bounds[order][::-1])[::-1], [0]))
    total, seen, least = np.zeros(n_docs, np.int64), None, 1
    for step, u in enumerate(order.tolist()):
        if not bounds[u]:
            break
        if seen is None and step & (step - 1) == 0 and n_docs > n:
            least = max(1, int(np.partition(total, n_docs - n)[n_docs - n]))
        if seen is None and left[step] < least:
            seen = np.flatnonzero(total + left[step] >= least)
        for t in units[u]:
            docs, added = places[starts[t] : starts[t + 1]], scores[starts[t] : starts[t + 1]]
            if seen is None:
                total[docs] += added
            elif len(docs):
                at = np.minimum(np.searchsorted(docs, seen), len(docs) - 1)
                total[seen] += np.where(docs[at] == seen, added[at], 0)
        if seen is not None:
            seen = seen[total[seen] + left[step + 1] >= least]
    seen = np.flatnonzero(total >= least) if seen is None else seen
    best = seen[np.argsort(-total[seen], kind="stable")[:n]]
    return best, total[best]


def search(index: DataFrame, items: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` documents that score highest for each item (item_id, text): item_id, rank (from 1), doc_id, score.

    A term's score in a document grows with its rarity and its share of the document. Equal scores are ordered by
    doc_id, and documents without any term of the item are not returned, so items with a null or empty text have no
    rows, nor have those without an id. Items that share an id are one item. Other columns are ignored.
    """
    scratch = Scratch(index.sparkSession, "lexical")
    with rows_at_a_time(index.sparkSession, 1):
        found = scratch.save(_found(index, items, n, scratch), "found")
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= n).select("item_id", "rank", "doc_id", "score")


def _found(index: DataFrame, items: DataFrame, n: int, scratch: Scratch) -> DataFrame:
    """The ``n`` best documents of every segment for each item: item_id, doc_id, score."""
    weighted = scratch.save(weighted_queries(index, items), "weighted")
    blocks = weighted.select("item_id").distinct().count() // QUERY_BLOCK + 1
    queries = weighted.groupBy("item_id", "n_docs", "n_terms").agg(F.sort_array(F.collect_list(F.struct("weight", "term"))).alias("terms"))
    queries = queries.groupBy(F.pmod(F.xxhash64("item_id"), F.lit(blocks)).alias("block"), "n_docs", "n_terms").agg(F.collect_list(F.struct("item_id", "terms")).alias("items"))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Terms of a block of queries as numbers, and the pairs in which queries hold them, frequent terms first."""
        for block in _rows(batches):
            terms, weights, pairs, item_ids, units = {}, [], {}, [], []
            for item in block["items"].to_pylist():
                own = []
                for t in item["terms"]:
                    own.append(terms.setdefault(t["term"], len(terms)))
                    if len(terms) > len(weights):
                        weights.append(t["weight"])
                # Of an odd number of terms, the last is paired with itself.
                own.extend(own[-1:] * (len(own) % 2))
                item_ids.append(item["item_id"])
                units.append([pairs.setdefault(pair, len(pairs)) for pair in zip(own[::2], own[1::2])])
            columns = [[block["n_docs"].as_py()], [block["n_terms"].as_py()], [list(terms)], [weights], *([list(x)] for x in zip(*pairs)), [item_ids], [units]]
            kinds = [pa.int64(), pa.int64(), *map(pa.list_, (pa.binary(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int32())))]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], [c.split()[0] for c in QUERIES.split(", ")])

    def with_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            starts, places, scores = scored_lists(row, row)
            bounds = pair_bounds(row["firsts"].to_numpy(), row["seconds"].to_numpy(), starts, places, scores, len(row["doc_ids"]))
            found = {"starts": starts, "places": places, "scores": scores, "bounds": bounds}
            yield _row({name: found.get(name, row.get(name)) for name in (c.split()[0] for c in SCORED.split(", "))})

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            doc_ids, starts, places, scores, firsts, seconds, bounds = (row[c.split()[0]].to_numpy() for c in SCORED.split(", ")[:7])
            for item_id, units in zip(row["item_ids"].to_pylist(), row["units"]):
                units = units.values.to_numpy()
                terms = [[a] if a == b else [a, b] for a, b in zip(firsts[units].tolist(), seconds[units].tolist())]
                best, found = best_documents(terms, bounds[units], starts, places, scores, len(doc_ids), n)
                yield pa.record_batch([pa.array(np.full(len(best), item_id)), pa.array(doc_ids[best]), pa.array(found)], ["item_id", "doc_id", "score"])

    asked = scratch.save(queries.mapInArrow(number, QUERIES), "queries")
    keyed = index.withColumn("key", F.xxhash64("doc_ids"))
    scored = scratch.save(against_all(keyed, "key", asked).drop("key").mapInArrow(with_scores, SCORED), "scored")
    return scored.mapInArrow(answer, "item_id long, doc_id long, score long")
