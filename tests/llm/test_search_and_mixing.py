"""Ranked search against scoring every document, and what a mix of sources promises."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from saleslake.llm import lexical, mixing, queries
from tests.compare import diff, duck, rows_of
from tests.conftest import data


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, n):
    held = [(i, Counter(terms(t))) for i, t in docs if i is not None]
    n_docs, total = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    asked = defaultdict(set)
    for item, text in items:
        asked[item].update(terms(text))
    out = []
    for item, own in asked.items():
        scores = []
        for i, c in held:
            m = 10 + 90 * c.total() * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in own if c[t])
            scores.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:n], 1) if s and item is not None]
    return sorted(out)


def test_search_finds_the_best_documents(spark, monkeypatch):
    monkeypatch.setattr(lexical, "SEGMENT_DOCS", 60)
    monkeypatch.setattr(lexical, "QUERY_BLOCK", 5)
    r = random.Random(6)
    words = ["".join(r.choices("abcé", k=r.randint(1, 4))) for _ in range(120)]
    text = lambda n: "-".join(r.choices(words, range(len(words), 0, -1), k=n))
    docs = [(i, text(r.randint(1, 60))) for i in range(400)]
    docs += [(i, docs[5][1].upper().replace("É", "é")) for i in range(400, 430)]  # copies tie
    docs += [(430, None), (431, ""), (432, " \t.!"), (433, text(30_000)), (None, text(9)), (7, docs[7][1]), (434, "ÀÉ 日本 x_y `z`")]
    items = [(i, text(r.randint(1, 25))) for i in range(20)] + [(20, docs[5][1]), (21, None), (22, ""), (23, "nowhere"), (24, "日本 À"), (24, "z"), (None, text(3))]
    table = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, terms string, score int").repartition(3)
    asked = spark.createDataFrame([(*i, "x") for i in items], "item_id int, text string, weight string")
    index = lexical.build_index(table).cache()
    found = [tuple(x) for x in lexical.search(index, asked, 7).collect()]
    assert sorted(found) == expected(docs, items, 7)
    nothing = lexical.build_index(table.where(F.lit(False)))
    assert lexical.search(nothing, asked).count() == 0 and lexical.search(index, asked.where(F.lit(False))).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_search_as_sql_states_it(spark, folder):
    _, found = rows_of(queries.best_matches(spark, data(folder)))
    missing, extra = diff(found, duck(data(folder), queries.reference_sql("best_matches"))[1])
    assert found and not missing and not extra


def shares(sizes, weights, total, copies):
    """Targets of sources in order, by dealing out again what full sources leave."""
    full = set()
    while True:
        rest = [i for i in range(len(sizes)) if i not in full]
        left = total - sum(copies * sizes[i] for i in full)
        level = left / sum(weights[i % len(weights)] for i in rest) if rest else 0
        over = {i for i in rest if weights[i % len(weights)] * level > copies * sizes[i]}
        if not over:
            return [copies * s if i in full else weights[i % len(weights)] * level for i, s in enumerate(sizes)]
        full |= over


def test_mix_meets_its_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "CELL", 20)
    r = random.Random(8)
    rows = [(i, " ".join("w" * r.randint(0, 900 if i % 97 == 0 else 40)), r.choice("ABBBBBBBbé") + "x" * (i % 2)) for i in range(900)]
    rows += [(900, None, "A"), (901, "\x85 é\xa0é\t\n", "empty"), (902, "", "none"), (903, "a b c", None), (904, "a " * 50, None), (None, "a b", "A"), (None, "a b", "A"), rows[3], rows[3]]
    table = spark.createDataFrame([(*x, "x", 3) for x in rows], "doc_id long, text string, source string, taken string, cell int").repartition(5)
    mix = lambda **kw: sorted((tuple(x) for x in mixing.mix(table, weights=(3, 1, 2), share=1.5, **kw).collect()), key=str)
    found = mix()
    size = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    assert sorted((str(i), n) for i, n, *_ in found) == sorted((str(i), size(t)) for i, t, _ in rows)
    sources = sorted({s for *_, s in rows if s is not None}) + [None]
    sizes = [sum(size(t) for _, t, own in rows if own == s) for s in sources]
    targets = dict(zip(sources, shares(sizes, (3, 1, 2), 1.5 * sum(sizes), 2)))
    source_of = {i: s for i, _, s in rows}
    taken = Counter()
    for i, n, source_size, target, words in found:
        source = source_of[i]
        assert source_size == sizes[sources.index(source)] and math.isclose(target, targets[source]) and 0 <= words <= 2 * n
        taken[source] += words
    assert all(abs(taken[s] - targets[s]) <= 0.5 for s in sources)
    assert sum(words % max(n, 1) > 0 for _, n, _, _, words in found) <= len(sources)
    assert mix() == found != mix(seed=8)
    assert mixing.mix(table.where(F.lit(False)), weights=(1,)).count() == 0


def test_favoured_documents_are_drawn_more_often(spark):
    table = spark.range(4000).selectExpr("id as doc_id", "'a b c' as text", "'s' as source", "if(id % 2 = 0, 4, 1) as favour")
    drawn = mixing.mix(table, weights=(1,), share=0.3, favour="favour").where("taken > 0")
    even = drawn.where("doc_id % 2 = 0").count() / drawn.count()
    assert 0.65 < even < 0.85 and abs(drawn.count() - 1200) <= 1
