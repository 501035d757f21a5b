"""Approximate and sampled answers: distinct counts, quantiles, heavy hitters, stratified samples.

Each uses Spark's mergeable aggregates, so partial results are combined map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.operators.rental import distinct_film_categories, distinct_rentals, hot_copies
from saleslake.operators.skew import join_splitting_hot_keys


def distinct_per_group(df: DataFrame, group: str, value: str, rsd: float = 0.01, exact_below: int = 1000) -> DataFrame:
    """``group`` and ``estimate``: distinct ``value`` per group.

    A HyperLogLog++ sketch (relative standard deviation ``rsd``) gives every group's estimate in one
    aggregation. Groups whose estimate is below ``exact_below`` are small by definition, so their
    exact distinct count is cheap; it replaces the estimate there.
    """
    est = df.groupBy(group).agg(F.approx_count_distinct(value, rsd).alias("estimate"))
    small = est.where(F.col("estimate") < exact_below).select(group)
    exact = df.join(small, group, "left_semi").groupBy(group).agg(F.count_distinct(value).alias("exact"))
    return est.join(exact, group, "left").select(group, F.coalesce("exact", "estimate").cast("bigint").alias("estimate"))


def film_rental_percentiles(t, accuracy: int = 10000) -> DataFrame:
    """Per category name: films with rentals, and approximate median and 90th percentile of rentals
    per film (rank error at most films / ``accuracy``)."""
    per_copy = distinct_rentals(t["rental"], ["rental_id", "inventory_id"]).groupBy("inventory_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    inv = t["inventory"].select("inventory_id", "film_id").where(F.col("film_id").isNotNull())
    per_film = inv.join(per_copy, "inventory_id").groupBy("film_id").agg(F.sum("n").alias("rentals"))
    named = distinct_film_categories(t["film_category"]).join(t["category"].select("category_id", "name"), "category_id")
    # A film reaches a name through one or more category ids; it counts once per name.
    film_names = named.select("film_id", "name").distinct()
    return (
        film_names.join(per_film, "film_id")
        .groupBy("name")
        .agg(
            F.count(F.lit(1)).alias("films"),
            F.percentile_approx("rentals", [0.5, 0.9], accuracy).alias("q"),
        )
        .select("name", "films", F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p90"))
    )


def heavy_hitters(rental: DataFrame, share: float = 0.01) -> DataFrame:
    """Copies taking at least ``share`` of all distinct rentals, with their rental counts.

    Counts per copy come from one aggregation with map-side partial counts (the hot copy folds to
    one row per task before the shuffle); the total is a single number. The counts are exact, which
    meets any error bound asked of an estimate.
    """
    per_copy = distinct_rentals(rental, ["rental_id", "inventory_id"]).groupBy("inventory_id").agg(
        F.count(F.lit(1)).alias("rentals_estimate")
    )
    total = per_copy.agg(F.sum("rentals_estimate")).first()[0] or 0
    return per_copy.where(F.col("rentals_estimate") >= F.lit(share * total)).select("inventory_id", "rentals_estimate")


def stratified_sample(t, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Each distinct rental of a known copy kept with probability ``fraction``, independently, by a
    hash of (rental_id, seed): the same seed and input keep the same rows whatever the partitioning,
    and every store is sampled at the same rate."""
    rentals = distinct_rentals(t["rental"], ["rental_id", "inventory_id", "rental_date"])
    joined = join_splitting_hot_keys(rentals, t["inventory"].select("inventory_id", "store_id"), "inventory_id", hot_copies(t))
    u = (F.abs(F.xxhash64(F.col("rental_id"), F.lit(seed))) % F.lit(1 << 52)) / F.lit(float(1 << 52))
    return joined.where(u < F.lit(fraction)).select("rental_id", "store_id", "rental_date")
