"""Differing paragraphs recovered from sketches, even ranges of documents, and packing of repeated and very long texts."""

import os

from pyspark.sql import functions as F

from saleslake.llm import packing, sketches

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _text(numbers):
    return "".join(f"Sentence number {n} stands here. " for n in numbers)


def test_sketches_give_back_the_differing_digests(spark):
    versions = [
        (range(50), range(50)), (range(50), [*range(49), 99]), (range(40), range(3, 47)), (range(300), range(200, 900)),
        ([], range(5)), ([], []), (range(2000), range(5000, 5002)),
    ]
    pairs = spark.createDataFrame([(i, _text(a), _text(b)) for i, (a, b) in enumerate(versions)], "i INT, a STRING, b STRING")
    pairs = pairs.select("i", sketches.sketched("a").alias("a"), sketches.sketched("b").alias("b"))
    for r in pairs.select("i", "a", "b", sketches.differing("a", "b").alias("found"), sketches.likeness("a", "b").alias("likeness")).collect():
        a, b = set(r.a.digests), set(r.b.digests)
        assert sorted(r.found) == sorted(a ^ b), r.i
        assert r.likeness == (1 - len(a ^ b) / (len(a) + len(b)) if a or b else 1)


def test_one_outlying_id_leaves_the_ranges_even(spark):
    ids = spark.range(20_000).select(F.when(F.col("id") == 7, 10**15).when(F.col("id") == 8, None).otherwise(F.col("id") * 3).alias("doc_id"))
    dealt = sketches.with_range(ids).groupBy("range").agg(F.count("*").alias("n"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    ranges = sorted(map(tuple, dealt.collect()))
    assert ranges[0][:2] == (-1, 1) and len(ranges) == 11
    assert max(n for _, n, _, _ in ranges) < 5000
    assert all(a[3] < b[2] for a, b in zip(ranges[1:], ranges[2:]))


def test_packing_groups_are_bounded_by_text(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_BYTES", 20_000)
    docs = spark.createDataFrame([(1, "same words " * 300)] * 30 + [(2, "long " * 20_000), (3, None)], "doc_id BIGINT, text STRING")
    pieces = packing.pack(docs, VOCABULARY, capacity=100).withColumn("group", F.shiftright("sequence_id", 32))
    groups = [r["n"] for r in pieces.groupBy("group").agg(F.sum("length").alias("n")).collect()]
    assert len(groups) >= 8 and max(groups) < 20_000
    assert pieces.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 100").count() == 0
    assert pieces.where("doc_id = 1 and start = 0").count() == 30
