"""Links and components of vectors against all pairs compared."""

import numpy as np
from pyspark.sql import functions as F

from saleslake.llm import embeddings


def expected(vectors, threshold=0.9):
    ids = sorted(i for i, v in vectors.items() if v and None not in v and np.isfinite(v).all() and any(v))
    unit = {i: np.array(vectors[i]) / np.linalg.norm(vectors[i]) for i in ids}
    near = {i: {j for j in ids if j != i and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= threshold} for i in ids}
    reach = {i: {i} | near.get(i, set()) for i in vectors}
    for _ in range(10):
        reach = {i: set().union(*(reach[j] for j in s)) for i, s in reach.items()}
    return {i: (len(near.get(i, ())), min(s)) for i, s in reach.items()}


def test_links_and_components(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK", 16)  # so that the large group is dealt out in blocks
    r = np.random.default_rng(2)
    hub = r.normal(size=20)
    vectors = {i: (hub + r.normal(size=20) * 0.05).tolist() if i % 3 == 0 else r.normal(size=20).tolist() for i in range(200)}
    vectors |= {200: vectors[1], 201: vectors[1], 202: None, 203: [0.0] * 20, 204: [float("nan")] * 20, 205: [None] + [1.0] * 19, 206: [1.0, 2.0], 207: [2.0, 4.0], 208: []}
    rows = [(i, v, "x") for i, v in vectors.items()]
    table = spark.createDataFrame(rows + [rows[0], (None, vectors[2], "x")], "vec_id long, embedding array<double>, links string")
    found = embeddings.near_duplicates(table).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == expected(vectors) and len(found) == len(vectors)
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in found)
    assert embeddings.near_duplicates(table.where(F.lit(False))).count() == 0
