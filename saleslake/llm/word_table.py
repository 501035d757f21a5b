"""Encoding and decoding of a corpus through a table of its words.

Natural text repeats its words. They are counted over the whole corpus, and each one frequent enough
to matter is encoded once into a table, where a join of its ids with the vocabulary's pieces also
gives its decoded form. The table is small whatever the corpus, so every task has it and looks up the
words of its texts by position. Rare words are encoded and decoded where they stand.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.llm.tokens import Encoder, read_vocabulary, stretch, words

#: A word is in the table if it makes up this share of the corpus; so the table never has more words than its inverse.
SHARE = 1 / 500_000
#: Rare words that a task remembers, or counts before it passes them on.
REMEMBERED = 200_000


def word_table(docs: DataFrame, vocabulary: str) -> pa.Table:
    """word, ids and pieces (the decoded bytes of each id) of the frequent words of a corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted(seen: Counter) -> pa.RecordBatch:
            return pa.record_batch([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], ["word", "n"])

        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(words(text.as_py()))
                if len(seen) > 2 * REMEMBERED:
                    yield counted(seen)
                    seen = Counter()
        yield counted(seen)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        core = Encoder(vocabulary).core
        for batch in batches:
            ids = [core.encode(stretch(w.as_py()), allowed_special="all") for w in batch.column(0)]
            yield pa.record_batch([batch.column(0), pa.array(ids, pa.list_(pa.int32()))], ["word", "ids"])

    chars = docs.select(F.sum(F.length("text"))).first()[0] or 0
    counts = docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    encoded = counts.where(F.col("n") >= chars * SHARE).select("word").mapInArrow(encode, "word string, ids array<int>")
    encoder = Encoder(vocabulary)
    pieces = [(i, piece) for piece, i in encoder.pieces.items()] + [(i, text.encode()) for text, i in encoder.special.items()]
    # The vocabulary's size bounds this table.
    piece_of = F.broadcast(docs.sparkSession.createDataFrame(pieces, "id int, piece binary"))
    placed = encoded.select("word", F.posexplode("ids").alias("at", "id")).join(piece_of, "id")
    table = placed.groupBy("word").agg(F.array_sort(F.collect_list(F.struct("at", "id", "piece"))).alias("found"))
    return table.select("word", F.col("found.id").alias("ids"), F.col("found.piece").alias("pieces")).toArrow()


def encode_and_decode(docs: DataFrame, vocabulary_path: str, digests: bool = True) -> DataFrame:
    """Token ids of every whole text, and the text decoded from them.

    Returns doc_id, n_tokens and either ids_sha256 and decoded_sha256 (digests of the ids in decimal,
    joined by commas, and of the decoded text) or, without ``digests``, ids and decoded themselves.
    Null texts count as empty; null ids and repeated rows are kept; other columns are ignored.
    """
    vocabulary = read_vocabulary(vocabulary_path)
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    frequent = docs.sparkSession.sparkContext.broadcast(word_table(texts, vocabulary))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        piece_of = {i: piece for piece, i in encoder.pieces.items()} | {i: text.encode() for text, i in encoder.special.items()}
        table = {word: (ids, b"".join(pieces)) for word, ids, pieces in zip(*(frequent.value.column(c).to_pylist() for c in ("word", "ids", "pieces")))}
        known, rare = {w: (",".join(map(str, ids)), len(ids), raw) for w, (ids, raw) in table.items()}, {}
        del table
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = []
                for word in words(text.as_py()):
                    entry = known.get(word) or rare.get(word)
                    if entry is None:
                        ids = encoder.core.encode(stretch(word), allowed_special="all")
                        if len(rare) >= REMEMBERED:
                            rare.clear()
                        entry = rare[word] = (",".join(map(str, ids)), len(ids), b"".join([piece_of[i] for i in ids]))
                    found.append(entry)
                ids, decoded = ",".join([x[0] for x in found if x[1]]), b"".join([x[2] for x in found])
                if digests:
                    ids, shown = hashlib.sha256(ids.encode()).hexdigest(), hashlib.sha256(decoded).hexdigest()
                else:
                    ids, shown = [int(i) for i in ids.split(",") if i], decoded.decode(errors="replace")
                rows.append((doc_id, sum([x[1] for x in found]), ids, shown))
            kinds = [pa.int64(), pa.int64(), pa.string() if digests else pa.list_(pa.int32()), pa.string()]
            if rows:
                yield pa.record_batch([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)], names)

    names = ["doc_id", "n_tokens", *(("ids_sha256", "decoded_sha256") if digests else ("ids", "decoded"))]
    return texts.mapInArrow(look_up, "doc_id long, n_tokens long, " + ("ids_sha256 string, decoded_sha256 string" if digests else "ids array<int>, decoded string"))
