"""The film-rental reports.

Each report is a function of a mapping from table name to DataFrame. Counts follow bag semantics of
the chained joins (a duplicated bridge or rental row counts twice, a film in two categories counts for
both), but the plans aggregate *below* each join: rentals per copy, per film, per actor. The results are
the same sums, while every join sees one row per key instead of the fan-out of all joined rows, and the
hot keys (one copy takes a large share of all rentals) are folded by map-side partial aggregation
before any shuffle.

Ranked reports sort by the measure descending and break ties by the group keys ascending, so a limit
cuts deterministically; ``orderBy(...).limit(k)`` plans as a single top-k (TakeOrderedAndProject).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

Tables = Mapping[str, DataFrame]

MONEY = "decimal(15,2)"


def films_per_category(t: Tables, by_id: bool = False) -> DataFrame:
    """Films per category name (or per id and name with ``by_id``), largest first.

    Every bridge row with a non-null film_id counts; bridge rows of unknown categories drop out, and
    categories with no bridge row give no row.
    """
    per_id = t["film_category"].groupBy("category_id").agg(F.count("film_id").alias("n"))
    joined = t["category"].select("category_id", "name").join(per_id, "category_id")
    if by_id:
        out = joined.select("category_id", "name", F.col("n").alias("film_count"))
        return out.orderBy(F.desc("film_count"), F.asc("category_id"))
    out = joined.groupBy("name").agg(F.sum("n").cast("bigint").alias("film_count"))
    return out.orderBy(F.desc("film_count"), F.asc("name"))


def _rentals_per_film(t: Tables) -> DataFrame:
    """(film_id, n): rental rows reaching each film through its copies."""
    per_copy = t["rental"].groupBy("inventory_id").agg(F.count("rental_id").alias("n"))
    copies = t["inventory"].select("inventory_id", "film_id").where(F.col("film_id").isNotNull())
    return copies.join(per_copy, "inventory_id").groupBy("film_id").agg(F.sum("n").alias("n"))


def actor_rentals(t: Tables, limit: int | None = 10) -> DataFrame:
    """Actor names ranked by rentals of their films; ``limit=None`` keeps every name.

    Actors are grouped by (first_name, last_name) as exact text, so namesakes merge.
    """
    per_film = _rentals_per_film(t)
    per_actor = (
        t["film_actor"].select("actor_id", "film_id").join(per_film, "film_id")
        .groupBy("actor_id").agg(F.sum("n").alias("n"))
    )
    out = (
        t["actor"].select("actor_id", "first_name", "last_name").join(per_actor, "actor_id")
        .groupBy("first_name", "last_name").agg(F.sum("n").cast("bigint").alias("rental_count"))
        .orderBy(F.desc("rental_count"), F.asc("first_name"), F.asc("last_name"))
    )
    return out.limit(limit) if limit is not None else out


def category_revenue(t: Tables, limit: int | None = 1) -> DataFrame:
    """Category names ranked by the payments of their films' rentals; ``limit=None`` keeps all.

    payments_cost is the exact sum of non-null amounts (null when all are null, sorted last) and
    payments_count the number of non-null amounts. Every payment row counts as stored.
    """
    per_rental = t["payment"].groupBy("rental_id").agg(
        F.sum("amount").alias("s"), F.count("amount").alias("c")
    )
    per_copy = (
        t["rental"].select("rental_id", "inventory_id").join(per_rental, "rental_id")
        .groupBy("inventory_id").agg(F.sum("s").alias("s"), F.sum("c").alias("c"))
    )
    per_film = (
        t["inventory"].select("inventory_id", "film_id").join(per_copy, "inventory_id")
        .groupBy("film_id").agg(F.sum("s").alias("s"), F.sum("c").alias("c"))
    )
    per_category = (
        t["film_category"].select("film_id", "category_id").join(per_film, "film_id")
        .groupBy("category_id").agg(F.sum("s").alias("s"), F.sum("c").alias("c"))
    )
    out = (
        t["category"].select("category_id", "name").join(per_category, "category_id")
        .groupBy("name")
        .agg(F.sum("s").cast(MONEY).alias("payments_cost"), F.sum("c").cast("bigint").alias("payments_count"))
        .orderBy(F.desc_nulls_last("payments_cost"), F.asc("name"))
    )
    return out.limit(limit) if limit is not None else out


def unstocked_films(t: Tables, distinct: bool = False) -> DataFrame:
    """Titles of films with no copy in inventory: one row per film, or per distinct title.

    Written as an anti join (an outer join plus a null test would stay an outer join in the plan);
    inventory rows with a null film_id match nothing.
    """
    stocked = t["inventory"].select("film_id").where(F.col("film_id").isNotNull())
    out = t["film"].select("film_id", "title").join(stocked, "film_id", "left_anti").select("title")
    return out.distinct() if distinct else out


def _films_per_actor_in_category(t: Tables, category: str | None) -> DataFrame:
    """(actor_id, name, n): bridge pairs linking each actor to films of each category name.

    With ``category`` only that exact name is kept; the category filter is applied to the small
    category table before any join.
    """
    cats = t["category"].select("category_id", "name")
    if category is not None:
        cats = cats.where(F.col("name") == F.lit(category))
    per_film = (
        t["film_category"].select("film_id", "category_id").join(cats, "category_id")
        .groupBy("film_id", "name").agg(F.count("film_id").alias("n"))
    )
    return (
        t["film_actor"].select("actor_id", "film_id").join(per_film, "film_id")
        .groupBy("actor_id", "name").agg(F.sum("n").alias("n"))
    )


def category_actors(t: Tables, category: str = "Children", limit: int | None = 3) -> DataFrame:
    """The actor names appearing most in films of one category name (exact text)."""
    per_actor = _films_per_actor_in_category(t, category)
    out = (
        t["actor"].select("actor_id", "first_name", "last_name").join(per_actor, "actor_id")
        .groupBy("first_name", "last_name").agg(F.sum("n").cast("bigint").alias("film_count"))
        .orderBy(F.desc("film_count"), F.asc("first_name"), F.asc("last_name"))
    )
    return out.limit(limit) if limit is not None else out


def top_actors_per_category(t: Tables, k: int = 3) -> DataFrame:
    """For every category name, the ``k`` actor names with most films in it, with their place.

    ``row_number() <= k`` plans a partial group limit before the shuffle, so each category's final
    task sees at most k rows per upstream partition rather than every actor of the category.
    """
    per_actor = _films_per_actor_in_category(t, None)
    counts = (
        t["actor"].select("actor_id", "first_name", "last_name").join(per_actor, "actor_id")
        .groupBy("name", "first_name", "last_name").agg(F.sum("n").cast("bigint").alias("film_count"))
    )
    w = Window.partitionBy("name").orderBy(F.desc("film_count"), F.asc("first_name"), F.asc("last_name"))
    return (
        counts.withColumn("place", F.row_number().over(w))
        .where(F.col("place") <= k)
        .select("name", "first_name", "last_name", "film_count", F.col("place").cast("int"))
    )


def report_suite(t: Tables) -> dict[str, DataFrame]:
    """The nine report results, keyed by report name."""
    return {
        "films_per_category": films_per_category(t),
        "films_per_category_id": films_per_category(t, by_id=True),
        "top_rented_actors": actor_rentals(t, limit=10),
        "actor_rental_ranking": actor_rentals(t, limit=None),
        "top_revenue_category": category_revenue(t, limit=1),
        "category_revenue_ranking": category_revenue(t, limit=None),
        "unstocked_films": unstocked_films(t),
        "unstocked_titles": unstocked_films(t, distinct=True),
        "top_actors_in_category": category_actors(t),
    }
