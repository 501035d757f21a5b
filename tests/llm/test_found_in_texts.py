"""Personal data and repeated passages against a plain search of the same texts."""

import random
import re
import time
from collections import defaultdict

import numpy as np
import pytest

from saleslake.llm import passages, privacy
from tests.conftest import data


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def by_form(text):
    digits = lambda s: re.sub("[^0-9]", "", s)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 12 <= len(digits(s)) <= 19 and luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    }
    return sorted((m.start(), list(rules).index(k), m.end()) for k, (p, fits) in rules.items() for m in re.finditer(p, text or "") if fits(m[0]))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_personal_data_of_the_given_documents(spark, folder):
    found = privacy.personal_data(spark.read.parquet(f"{data(folder)}/documents.parquet")).collect()
    assert any(r["spans"] for r in found)
    for r in found:
        assert [(s["start"], s["kind"], s["stop"]) for s in r["spans"] if s["kind"] < 4] == by_form(r["text"])


def test_personal_data_in_made_up_strings(spark):
    r = random.Random(9)
    texts = ["".join(r.choices("ab1234.@@..%_- +()", k=r.randint(1, 60))) for _ in range(3000)] + ["a@b.c%d@e.f", "a@b.c.%x@y.z@q.r", "1.2.3.4.5.6.7.8.9"]
    table = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, found_id string, spans string")
    for row in privacy.personal_data(table).collect():
        assert [(s["start"], s["kind"], s["stop"]) for s in row["spans"] if s["kind"] < 4] == by_form(row["text"]), row["text"]


def test_a_long_word_takes_no_more_than_its_length(spark):
    for word in ("a" * 1_000_000, "1" * 1_000_000, "1." * 100_000, "+1" * 100_000):
        began = time.time()
        assert privacy.personal_data(spark.createDataFrame([(1, word)], "doc_id long, text string")).count() == 1
        assert time.time() - began < 20


def test_every_exact_repeat_of_fifty_words_is_found(spark):
    docs = spark.read.parquet(f"{data('sf0.01')}/documents.parquet")
    covered = defaultdict(lambda: np.zeros(30_000, bool))
    for r in passages.repeated_passages(docs).collect():
        assert r["source_doc_id"] < r["doc_id"] and r["similarity"] >= 0.5
        covered[r["doc_id"]][r["start_word"] : r["end_word"]] = True
    first, repeats = {}, 0
    for r in docs.select("doc_id", "text").orderBy("doc_id").collect():
        words = (r["text"] or "").encode().lower().split()
        own = {hash(tuple(words[i : i + 50])): i for i in range(len(words) - 49)}
        for key, i in own.items():
            if first.setdefault(key, r["doc_id"]) != r["doc_id"]:
                repeats += 1
                assert covered[r["doc_id"]][i : i + 50].all(), (r["doc_id"], i, first[key])
    assert repeats > 100


def test_near_repeats_are_found(spark):
    # Made-up passages of 60 words, repeated with one word changed.
    r = random.Random(10)
    text = lambda n: ["".join(r.choices("abcdefgh", k=6)) for _ in range(n)]
    rows = []
    for i in range(100):
        passage = text(60)
        changed = [*passage[:30], "other", *passage[31:]]
        rows += [(i, " ".join(text(40) + passage + text(30))), (1000 + i, " ".join(text(70) + changed + text(9)))]
    found = {(x["source_doc_id"], x["doc_id"]) for x in passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(found & {(i, 1000 + i) for i in range(100)}) >= 97 and all(b == a + 1000 for a, b in found)
