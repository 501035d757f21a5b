"""The co-star graph: actors linked when they share a film.

Everything runs on the actor–film bridge as DataFrames. The iterative algorithms (components,
separation, PageRank) work on the bipartite actor–film graph or the weighted co-star edges, with one
round of joins and aggregations per iteration; each round's state is checkpointed to the shared
checkpoint folder so lineage stays short and a lost executor only costs the current round.
Iterations continue until nothing changes (or, for PageRank, until the scores stop moving beyond a
tolerance well below the required accuracy).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.config import work_dir


def cast_pairs(film_actor: DataFrame) -> DataFrame:
    """Distinct (actor_id, film_id) pairs of the bridge."""
    return film_actor.select("actor_id", "film_id").distinct()


def costar_pairs(film_actor: DataFrame) -> DataFrame:
    """One row per unordered pair of actors sharing films: actor_a < actor_b, shared_films.

    The self-join on film_id emits one row per pair of cast members of each film, which is exactly
    the support of the result (every such pair is an output row's contribution); the join is on the
    film id, so a film with a very large cast is a skewed key that adaptive execution splits.
    """
    p = cast_pairs(film_actor)
    a = p.select(F.col("actor_id").alias("actor_a"), "film_id")
    b = p.select(F.col("actor_id").alias("actor_b"), "film_id")
    return (
        a.join(b, "film_id").where(F.col("actor_a") < F.col("actor_b"))
        .groupBy("actor_a", "actor_b").agg(F.count(F.lit(1)).alias("shared_films"))
    )


class _Rounds:
    """Each round's state written once as a table in the job's folder under the shared checkpoint
    folder and read back. This cuts lineage like a checkpoint and also gives the next round fresh
    size statistics: a checkpoint keeps the estimate of the plan it replaced, which would compound
    over many rounds of joins."""

    def __init__(self, spark, name: str):
        self.spark = spark
        self.folder = work_dir(spark, name)
        self.n = 0

    def __call__(self, df: DataFrame) -> DataFrame:
        self.n += 1
        path = f"{self.folder}/round-{self.n:05d}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)


def connected_components(film_actor: DataFrame, actors: DataFrame | None = None) -> DataFrame:
    """actor_id, component (smallest actor_id of its component), size.

    Minimum-label propagation over the bipartite actor–film graph: a film takes the smallest label
    of its cast, an actor the smallest label of its films. Labels only decrease, so the loop stops
    when a round changes no actor's label.
    """
    spark = film_actor.sparkSession
    _checkpoint = _Rounds(spark, "components")
    edges = _checkpoint(cast_pairs(film_actor))
    nodes = edges.select("actor_id")
    if actors is not None:
        nodes = nodes.unionByName(actors.select("actor_id"))
    labels = _checkpoint(nodes.distinct().withColumn("label", F.col("actor_id")))
    while True:
        film_label = edges.join(labels, "actor_id").groupBy("film_id").agg(F.min("label").alias("label"))
        pulled = edges.join(film_label, "film_id").groupBy("actor_id").agg(F.min("label").alias("pulled"))
        nxt = labels.join(pulled, "actor_id", "left").select(
            "actor_id", F.least("label", F.coalesce("pulled", "label")).alias("label"),
            (F.coalesce(F.col("pulled"), F.col("label")) < F.col("label")).alias("changed"),
        )
        nxt = _checkpoint(nxt)
        if nxt.where("changed").isEmpty():
            labels = nxt.drop("changed")
            break
        labels = nxt.drop("changed")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("actor_id", F.col("label").alias("component"), "size")


def separation(film_actor: DataFrame, source: int = 1) -> DataFrame:
    """actor_id, hops: shortest number of co-star links from ``source`` to every reachable actor.

    Breadth-first search over the bipartite graph; each round expands the frontier through films not
    yet used, so every film and actor is expanded once.
    """
    spark = film_actor.sparkSession
    _checkpoint = _Rounds(spark, "separation")
    edges = _checkpoint(cast_pairs(film_actor))
    visited = _checkpoint(spark.createDataFrame([(int(source), 0)], "actor_id BIGINT, hops INT"))
    frontier = visited
    used_films = spark.createDataFrame([], "film_id BIGINT")
    hops = 0
    while True:
        hops += 1
        films = edges.join(frontier.select("actor_id"), "actor_id").select("film_id").distinct().join(
            used_films, "film_id", "left_anti"
        )
        films = _checkpoint(films)
        if films.isEmpty():
            break
        reached = (
            edges.join(films, "film_id").select("actor_id").distinct()
            .join(visited.select("actor_id"), "actor_id", "left_anti")
            .withColumn("hops", F.lit(hops))
        )
        frontier = _checkpoint(reached)
        if frontier.isEmpty():
            break
        used_films = _checkpoint(used_films.unionByName(films))
        visited = _checkpoint(visited.unionByName(frontier))
    return visited


def pagerank(film_actor: DataFrame, damping: float = 0.85, tol: float = 1e-5) -> DataFrame:
    """actor_id, score: PageRank of the weighted co-star graph (edge weight = shared films).

    score(v) = (1-d)/N + d * (sum over neighbours u of score(u) * w(u,v) / W(u) + dangling / N),
    where W(u) is u's total edge weight and ``dangling`` the score of actors without co-stars.

    The co-star edges are never formed. Since w(u,v) counts the films u and v share, the neighbour
    sum factors through films: with x(u) = score(u) / W(u) and S(f) the sum of x over film f's cast,
    it equals the sum over v's films of S(f) - x(v). W(u) is the sum over u's films of (cast size - 1).
    So each round is two aggregations over the actor-film bridge, linear in its size even when a
    film has a very large cast.

    Power iteration until no score changes by more than ``tol`` relative to itself; the remaining
    error is then below tol * d / (1 - d) relative (5.7e-5 with the defaults). Each round's scores
    are written once and read back, which also keeps the query plan from growing round after round.
    """
    spark = film_actor.sparkSession
    _checkpoint = _Rounds(spark, "pagerank")
    bridge = cast_pairs(film_actor)
    cast = bridge.groupBy("film_id").agg(F.count(F.lit(1)).alias("cast"))
    edges = _checkpoint(bridge.join(cast, "film_id"))
    nodes = _checkpoint(
        edges.groupBy("actor_id").agg(
            F.sum(F.col("cast") - 1).cast("double").alias("w"), F.count(F.lit(1)).cast("double").alias("films")
        )
    )
    n, total_w = nodes.agg(F.count(F.lit(1)), F.sum("w")).first()
    if not n:
        return spark.createDataFrame([], "actor_id BIGINT, score DOUBLE")
    # Start from the teleport share plus the random walk's stationary share W(u) / sum W, which is
    # close to the answer, so fewer rounds are needed than from the uniform vector.
    walk = F.col("w") / F.lit(total_w) if total_w else F.lit(1.0 / n)
    scores = _checkpoint(nodes.withColumn("score", F.lit((1.0 - damping) / n) + F.lit(damping) * walk))
    dangling_mass = scores.agg(F.sum(F.when(F.col("w") == 0, F.col("score")).otherwise(0.0))).first()[0] or 0.0
    while True:
        base = (1.0 - damping) / n + damping * dangling_mass / n
        share = F.when(F.col("w") > 0, F.col("score") / F.col("w")).otherwise(0.0)
        x = scores.select("actor_id", share.alias("x"))
        # Broadcast joins would send a copy of the scores through the driver in every round.
        per_film = edges.join(x.hint("merge"), "actor_id").groupBy("film_id").agg(F.sum("x").alias("s"))
        per_actor = edges.select("actor_id", "film_id").join(per_film.hint("merge"), "film_id").groupBy("actor_id").agg(
            F.sum("s").alias("s")
        )
        nxt = _checkpoint(
            scores.withColumn("x", share).join(per_actor.hint("merge"), "actor_id", "left").select(
                "actor_id", "w", "films",
                (F.lit(base) + F.lit(damping) * (F.coalesce("s", F.lit(0.0)) - F.col("films") * F.col("x"))).alias("score"),
                F.col("score").alias("old"),
            )
        )
        change, dangling_mass = nxt.agg(
            F.max(F.abs(F.col("score") - F.col("old")) / F.col("score")),
            F.sum(F.when(F.col("w") == 0, F.col("score")).otherwise(0.0)),
        ).first()
        scores = nxt.select("actor_id", "w", "films", "score")
        dangling_mass = dangling_mass or 0.0
        if change is None or change < tol:
            break
    return scores.select("actor_id", "score")
