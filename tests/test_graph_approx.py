"""Co-star graph algorithms against plain Python, and the approximate answers against their bounds."""

import math
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from saleslake import jobs
from saleslake.operators import graph
from tests.conftest import data

BRIDGE = [(1, 10), (2, 10), (2, 11), (3, 11), (3, 11), (4, 12), (5, 12), (6, 13), (7, 14), (8, 14), (8, 15), (9, 15)]


def _bridge(spark, rows=BRIDGE):
    return spark.createDataFrame(rows, "actor_id BIGINT, film_id BIGINT")


def test_components_and_separation(spark):
    fa = _bridge(spark)
    actors = spark.createDataFrame([(i,) for i in range(1, 12)], "actor_id BIGINT")
    comp = {r.actor_id: (r.component, r.size) for r in graph.connected_components(fa, actors).collect()}
    assert comp[3] == (1, 3) and comp[5] == (4, 2) and comp[6] == (6, 1) and comp[9] == (7, 3) and comp[11] == (11, 1)
    sep = {r.actor_id: r.hops for r in graph.separation(fa, 1).collect()}
    assert sep == {1: 0, 2: 1, 3: 2}
    assert {r.actor_id: r.hops for r in graph.separation(fa, 42).collect()} == {42: 0}


def _pagerank_numpy(rows, d=0.85):
    films = defaultdict(set)
    for a, f in set(rows):
        films[f].add(a)
    nodes = sorted({a for a, _ in rows})
    idx = {a: i for i, a in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for cast in films.values():
        for a in cast:
            for b in cast:
                if a != b:
                    w[idx[a], idx[b]] += 1
    out = w.sum(axis=1)
    s = np.full(n, 1.0 / n)
    for _ in range(1000):
        dang = s[out == 0].sum()
        contrib = np.zeros(n)
        nz = out > 0
        contrib = (s[nz, None] * w[nz] / out[nz, None]).sum(axis=0)
        new = (1 - d) / n + d * (contrib + dang / n)
        if np.abs(new - s).sum() < 1e-15:
            s = new
            break
        s = new
    return {a: s[idx[a]] for a in nodes}


def test_pagerank_matches_power_iteration(spark):
    expected = _pagerank_numpy(BRIDGE)
    got = {r.actor_id: r.score for r in graph.pagerank(_bridge(spark)).collect()}
    assert got.keys() == expected.keys()
    assert abs(sum(got.values()) - 1.0) < 1e-6
    for a, v in expected.items():
        assert abs(got[a] - v) <= 1e-4 * v


def test_pagerank_on_store_tables(spark):
    rows = pq.read_table(data("sf0.01") + "/film_actor.parquet", columns=["actor_id", "film_id"]).to_pylist()
    expected = _pagerank_numpy([(r["actor_id"], r["film_id"]) for r in rows])
    got = {r.actor_id: r.score for r in jobs.actor_costar_pagerank(spark, data("sf0.01")).collect()}
    assert got.keys() == expected.keys()
    assert all(abs(got[a] - v) <= 1e-4 * v for a, v in expected.items())


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approx_distinct_clients(spark, dataset):
    folder = data(dataset)
    exact = {r.ds: r.n for r in jobs._sales(spark, folder).groupBy("ds").agg(F.count_distinct("client").alias("n")).collect()}
    got = {r.ds: r.clients_estimate for r in jobs.approx_distinct_clients_per_day(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for ds, n in exact.items():
        if n < 100:
            assert got[ds] == n
        else:
            assert abs(got[ds] - n) <= 0.05 * n


def test_film_rental_percentiles_within_rank_bound(spark):
    folder = data("sf0.01")
    t = jobs._tables(spark, folder, ["rental", "inventory", "film_category", "category"])
    rentals = t["rental"].dropDuplicates(["rental_id"]).join(t["inventory"], "inventory_id").groupBy("film_id").agg(
        F.count(F.lit(1)).alias("n"))
    names = t["film_category"].select("film_id", "category_id").distinct().join(t["category"], "category_id").select("film_id", "name").distinct()
    per_name = defaultdict(list)
    for r in names.join(rentals, "film_id").collect():
        per_name[r.name].append(r.n)
    got = {r.name: r for r in jobs.approx_film_rental_percentiles(spark, folder).collect()}
    assert got.keys() == per_name.keys()
    for name, values in per_name.items():
        values.sort()
        assert got[name].films == len(values)
        tol = max(1, math.ceil(0.01 * len(values)))
        for q, v in ((0.5, got[name].p50), (0.9, got[name].p90)):
            exact_rank = next(i for i, x in enumerate(values) if (i + 1) >= q * len(values))
            ranks = [i for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(i - exact_rank) for i in ranks) <= tol


def test_heavy_hitters_bounds(spark):
    folder = data("sf0.01")
    r = jobs.read_table(spark, folder, "rental", ["rental_id", "inventory_id"]).dropDuplicates(["rental_id"])
    counts = {x.inventory_id: x.n for x in r.groupBy("inventory_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    got = {x.inventory_id: x.rentals_estimate for x in jobs.heavy_hitter_copies(spark, folder).collect()}
    for i, c in counts.items():
        if c >= 0.01 * total:
            assert i in got and abs(got[i] - c) <= 0.001 * total
        if c < 0.005 * total:
            assert i not in got


def test_sample_is_repeatable_and_stratified(spark):
    folder = data("sf0.1")
    a = jobs.sample_rentals_by_store(spark, folder)
    rows = a.collect()
    assert len({r.rental_id for r in rows}) == len(rows)
    again = {r.rental_id for r in jobs.sample_rentals_by_store(spark, folder).collect()}
    assert again == {r.rental_id for r in rows}
    t = jobs._tables(spark, folder, ["rental", "inventory"])
    per_store = {x.store_id: x.n for x in t["rental"].dropDuplicates(["rental_id"]).join(t["inventory"], "inventory_id")
                 .groupBy("store_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    kept = defaultdict(int)
    for r in rows:
        kept[r.store_id] += 1
    f = 0.01
    for s, n in per_store.items():
        assert abs(kept[s] - n * f) <= 3 * math.sqrt(n * f * (1 - f)) + 1
