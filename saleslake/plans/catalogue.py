"""The film catalogue: what the store knows of every film, from its loaded tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.operators.rental import MONEY, current_payments, distinct_film_categories, distinct_rentals


def film_catalogue(t: Mapping[str, DataFrame]) -> DataFrame:
    """One row per film with its category names, actors, copies, rentals and revenue.

    Rentals and payments are summed per copy, then per film, before they meet the films; what a film
    doesn't have is an empty list or zero.
    """
    names = (
        distinct_film_categories(t["film_category"]).join(t["category"].select("category_id", "name"), "category_id")
        .groupBy("film_id").agg(F.array_sort(F.collect_list("name")).alias("categories"))
    )
    cast = t["film_actor"].select("film_id", "actor_id").distinct().join(t["actor"].select("actor_id"), "actor_id", "left_semi")
    actors = cast.groupBy("film_id").agg(F.count(F.lit(1)).alias("actors"))
    paid = current_payments(t["payment"]).groupBy("rental_id").agg(F.sum("amount").alias("revenue"))
    per_copy = distinct_rentals(t["rental"], ["rental_id", "inventory_id"]).join(paid, "rental_id", "left").groupBy("inventory_id").agg(
        F.count(F.lit(1)).alias("rentals"), F.sum("revenue").alias("revenue")
    )
    stock = t["inventory"].select("inventory_id", "film_id").join(per_copy, "inventory_id", "left").groupBy("film_id").agg(
        F.count(F.lit(1)).alias("copies"), F.sum("rentals").alias("rentals"), F.sum("revenue").alias("revenue")
    )
    films = t["film"].select("film_id", "title", "description", "special_features", "last_update", "language_id")
    full = films.join(names, "film_id", "left").join(actors, "film_id", "left").join(stock, "film_id", "left")
    return full.select(
        *films.columns, F.coalesce("categories", F.array().cast("array<string>")).alias("categories"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("actors", "copies", "rentals")],
        F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue"),
    )
