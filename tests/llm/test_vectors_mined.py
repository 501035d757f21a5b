"""Hard negatives against plain inner products, and against SQL over the given vectors."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from saleslake.llm import hard_negatives, queries
from tests.compare import diff, duck, rows_of
from tests.conftest import data


def expected(rows, positives, negatives):
    known = {}
    for i, v, label in sorted((r[:3] for r in rows if r[0] is not None and r[1] and r[2] is not None), key=lambda r: (r[0], r[2])):
        if None not in v and all(map(math.isfinite, v)) and max(map(abs, v)) < 2**54:
            known.setdefault(i, ([math.floor(256 * x) for x in v], label))
    out = set()
    for a, (v, label) in known.items():
        if a % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, own == label) for i, (w, own) in known.items() if i != a and len(w) == len(v))
        for p, positive, _ in [s for s in scored if s[2]][:positives]:
            fit = [(-n, i) for n, i, same in scored if not same and -30 * p <= -100 * n <= -90 * p]
            out |= {(a, positive, rank, i, -p, n) for rank, (n, i) in enumerate(fit[:negatives], 1)}
    return out


def test_products_from_subset_sums_are_exact():
    r = np.random.default_rng(4)
    for width, size in ((1, 3), (8, 200), (13, 2**20), (64, 2**27), (9, 1)):
        a, c = r.integers(-size, size, (70, width)), r.integers(-size, size, (2100, width))
        assert (hard_negatives.inner_products(a, hard_negatives.bit_planes(c)) == a @ c.T).all()


def test_hard_negatives_of_small_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "CANDIDATE_BLOCK", 200)  # several blocks of either kind
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 50)
    r = random.Random(5)
    rows = [(i, [round(r.gauss(0, 1) + 0.6, 1) for _ in range(9)], i % 3) for i in range(150)]
    rows += [(i, rows[7][1], i % 2) for i in range(150, 190)]  # a group of equal vectors
    rows += [(200, None, 1), (210, [None] + [1.0] * 8, 1), (220, [math.nan] * 9, 1), (230, [math.inf] * 9, 1), (240, [1.0] * 9, None)]
    rows += [(250, [], 1), (260, [1.0, 2.0], 1), (261, [1.0, 2.5], 1), (262, [0.5, 0.5], 2), (None, [1.0] * 9, 1), (270, [1e300] * 9, 1), rows[10], (20, rows[3][1], 9)]
    table = spark.createDataFrame([(*x, "x") for x in rows], "vec_id long, embedding array<double>, label int, rank string").repartition(4)
    found = hard_negatives.mine(table, F.col("vec_id") % 10 == 0, positives=3, negatives=4).collect()
    assert {tuple(x) for x in found} == expected(rows, 3, 4) and len(found) == len({tuple(x) for x in found}) > 50
    assert hard_negatives.mine(table.where(F.lit(False)), F.lit(True)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hard_negatives_as_sql_states_them(spark, folder):
    _, found = rows_of(queries.hard_negative_examples(spark, data(folder)))
    missing, extra = diff(found, duck(data(folder), queries.reference_sql("hard_negative_examples"))[1])
    assert found and not missing and not extra
