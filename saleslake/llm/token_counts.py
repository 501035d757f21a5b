"""Token counts of documents, without keeping the tokens."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.llm.tokens import Encoder, portions, read_vocabulary

#: Characters encoded in one call.
BATCH_CHARS = 1 << 20


def balanced(texts: Iterator[str]) -> Iterator[list[tuple[int, str]]]:
    """Group texts into batches of about equal size, each text with its row; long texts are cut at safe places."""
    batch: list[tuple[int, str]] = []
    held = 0
    for row, text in enumerate(texts):
        for part in portions(text):
            batch.append((row, part))
            held += len(part)
            if held >= BATCH_CHARS:
                yield batch
                batch, held = [], 0
    if batch:
        yield batch


def count_tokens(docs: DataFrame, vocabulary_path: str, limit: int = 1024) -> DataFrame:
    """UTF-8 bytes and tokens of every document's whole text, and whether it has more than ``limit`` tokens.

    Returns doc_id, n_bytes, n_tokens and over_limit, a row for each input row in whatever order. Null texts
    count as empty; null and repeated ids are passed on; other columns are ignored.
    """
    vocabulary = read_vocabulary(vocabulary_path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        core = Encoder(vocabulary).core
        for rows in batches:
            counts = [0] * rows.num_rows
            for batch in balanced(t.as_py() for t in rows.column("text")):
                for (row, _), ids in zip(batch, core.encode_batch([t for _, t in batch], num_threads=1, allowed_special="all")):
                    counts[row] += len(ids)
            yield pa.record_batch([rows.column("doc_id"), rows.column("n_bytes"), pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text"), F.lit("")).alias("text"))
    sized = texts.withColumn("n_bytes", F.octet_length("text").cast("long"))
    return sized.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)
