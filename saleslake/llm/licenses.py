"""Licence notices in documents, by an exact set-similarity join of licence templates with blocks of text.

A template's words are put in order of their frequency in the whole corpus. A block that holds the
required share of a template must hold one of its few rarest words, so only the surroundings of
those are looked at, and a block's length and the words still ahead rule out most of them before
the exact count. No block that meets the threshold is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases that name a licence; their words must stand in this order.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Sentences from public licence notices, of which most words must stand together.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2 0": "apache",
    "this work is licensed under the gnu general public license version 3": "gpl",
    "this program is free software you can redistribute it and or modify it": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "this work is licensed under a creative commons attribution license": "cc-by",
    "all rights reserved": "reserved",
}
#: Lower-cases ASCII letters and turns ASCII characters that are neither letters nor digits into spaces.
TO_WORDS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


@dataclass
class Template:
    label: str
    words: list[bytes]
    threshold: float
    #: Whether the words must stand in order with nothing between them.
    phrase: bool

    @property
    def needed(self) -> int:
        return math.ceil(self.threshold * len(set(self.words)) - 1e-9)

    @property
    def span(self) -> int:
        """The longest block in which the words may lie scattered."""
        return len(self.words) if self.phrase else math.ceil(len(self.words) * 1.25)

    def order(self, frequency: dict[bytes, int]) -> list[bytes]:
        """Distinct words, the rarest in the corpus first."""
        return sorted(set(self.words), key=lambda w: (frequency.get(w, 0), w))


def templates(threshold: float = 0.8) -> list[Template]:
    return [Template(label, text.encode().split(), 1.0, True) for text, label in PHRASES.items()] + [
        Template(label, text.encode().split(), threshold, False) for text, label in NOTICES.items()
    ]


def blocks(words: list[bytes], template: Template, ordered: list[bytes]) -> Iterator[tuple[int, float]]:
    """Start and containment of every block that holds at least the needed share of the template's words."""
    if len(words) < template.needed:
        return
    rank = {w: i for i, w in enumerate(ordered)}
    prefix = len(ordered) - template.needed + 1
    hits = [(at, rank[w]) for at, w in enumerate(words) if w in rank]
    reach = -1
    for i, (at, _) in enumerate(hits):
        if i > reach:  # the next rare word decides whether blocks from here on can qualify
            reach = next((j for j in range(i, len(hits)) if hits[j][1] < prefix), len(hits))
        if reach == len(hits):
            return
        if hits[reach][0] >= at + template.span:
            continue
        found: set[int] = set()
        for j in range(i, len(hits)):
            if hits[j][0] >= at + template.span:
                break
            found.add(hits[j][1])
        if len(found) >= template.needed:
            yield at, len(found) / len(ordered)


def scan(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Licence phrases and notices in every whole text.

    Returns doc_id, n_words, n_base (places of the phrases), first_word and last_word (the first and
    last of them, counted in words from 0; else null), base_labels (of the phrases), labels (of phrases
    and notices; both distinct, sorted and comma-joined, empty for none) and score, the largest share of
    a notice or phrase found in a block, 0 if none reaches its threshold. Null texts count as empty; null
    and repeated ids are kept; other columns are ignored.
    """
    known = templates(threshold)
    vocabulary = {w for t in known for w in t.words}
    schema = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    names = [x.split()[0] for x in schema.split(", ")]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = dict.fromkeys(vocabulary, 0)
        for batch in batches:
            for text in batch.column("text"):
                for w in (text.as_py() or "").encode().translate(TO_WORDS).split():
                    if w in total:
                        total[w] += 1
        yield pa.record_batch([pa.array(total, pa.binary()), pa.array(total.values(), pa.int64())], ["word", "n"])

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    counted = texts.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    frequency = {bytes(r["word"]): r["n"] for r in counted.collect()}  # only words of the templates
    ordered = [(t, t.order(frequency)) for t in known]
    rare = {w for t, o in ordered for w in o[: len(o) - t.needed + 1]}

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = (text.as_py() or "").encode().translate(TO_WORDS).split()
                places: list[int] = []
                base, other, score = set(), set(), 0.0
                for template, order in [] if rare.isdisjoint(words) else ordered:
                    for at, share in blocks(words, template, order):
                        if not template.phrase:
                            other.add(template.label)
                        elif words[at : at + template.span] == template.words:
                            places.append(at)
                            base.add(template.label)
                        else:
                            continue
                        score = max(score, share)
                rows.append((doc_id, len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(base)), ",".join(sorted(base | other)), score))
            if rows:
                yield pa.table(dict(zip(names, zip(*rows)))).cast(pa.schema(kinds)).combine_chunks().to_batches()[0]

    kinds = [(n, {"long": pa.int64(), "string": pa.string(), "double": pa.float64()}[x.split()[1]]) for n, x in zip(names, schema.split(", "))]
    return texts.mapInArrow(find, schema)
