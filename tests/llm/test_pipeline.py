"""The whole preparation of a corpus, on made-up documents with odd rows among them."""

import os
import random


import numpy as np

import corpus_pipeline
from saleslake.llm import simhash
from saleslake.llm.tokens import Encoder, read_vocabulary

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, others int"


def words(seed, n):
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefghij", k=r.randint(3, 8))) for _ in range(n))


def write(spark, folder, rows, labels):
    rows = [(i, t, "en", "s", len(t or ""), "k", 1) for i, t in rows]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_one_row_of_each_group_stays(spark):
    rows = [(1, "a b c d e f"), (2, "a b c d e f"), (2, "a b c d e f"), (None, "a b c d e f"), (None, "x y z"), (None, "x y z"), (3, words(1, 50)), (3, words(1, 50)), (4, None), (5, "")]
    docs = spark.createDataFrame([(i, t, "en", "s", 7, "k", 1) for i, t in rows], SCHEMA)
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((str(r["doc_id"]), r["n_chars"]) for r in kept.collect()) == [("1", 7), ("3", 7), ("4", 7), ("None", 7)]


def test_every_stage_takes_effect(spark, scratch):
    passage = words(9077, 70)
    # Made-up insults and addresses.
    rows = [(i, words(i, 60) + (" zorgbat zorgbat " + words(i + 5000, 3) if i % 4 == 0 else "")) for i in range(300)]
    rows += [(300, rows[1][1]), (301, words(301, 40) + " " + passage), (302, words(302, 40) + " " + passage + " end"), (303, words(303, 30) + " write to ann@example.com now")]
    rows += [(304, None), (305, ""), (None, words(306, 20)), (303, words(307, 20)), (308, words(308, 30_000)), rows[1]]
    write(spark, scratch, rows, [(i, 1, int(i % 4 == 0)) for i in range(200)])
    pieces = corpus_pipeline.run(spark, scratch).collect()
    encoder = Encoder(read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
    texts = {}
    for p in sorted(pieces, key=lambda p: (str(p["doc_id"]), p["start"])):
        texts.setdefault(p["doc_id"], []).extend(np.frombuffer(p["ids"], "<u4").tolist())
    text = {i: encoder.core.decode([t for t in x if t]) for i, x in texts.items()}
    assert not any("zorgbat" in t for t in text.values()) and set(range(1, 300, 4)) <= set(text)
    assert 300 not in text and passage in text[301]
    assert passage[50:400] not in text[302] and text[302].endswith("end")
    assert "ann@example.com" not in text[303] and "[EMAIL]" in text[303] and None in text
    assert (304 in text) and 305 not in text and len(text[308].split()) == 30_000
