"""When a store had no copy of a film left to rent."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saleslake.functions.timeutil import utc_date
from saleslake.operators.rental import distinct_rentals
from saleslake.operators.skew import hot_keys, join_splitting_hot_keys


def film_stockouts(t: Mapping[str, DataFrame], as_of: str = "2024-01-01 00:00:00+00:00") -> DataFrame:
    """Per store and film that was out of stock before ``as_of``: copies, stockouts (unbroken stretches) and seconds_out.

    A rental holds its copy from rental_date up to, but not including, return_date; without one, until the
    copy is rented again. A film is out of stock while all its copies in the store are held.

    Each copy is first reduced to the moments at which it is taken or becomes free. Their running sum gives the
    copies held of a film. Both steps work by day, with what earlier days leave carried in, so a copy or film
    with a large share of all rentals is spread over as many tasks as it has days.
    """
    end = F.lit(as_of).cast("timestamp")
    changes = _copy_changes(distinct_rentals(t["rental"], ["rental_id", "inventory_id", "rental_date", "return_date"]), end)
    copies = t["inventory"].select("inventory_id", "store_id", "film_id").where(F.col("film_id").isNotNull())
    film = ["store_id", "film_id"]
    moments = (
        join_splitting_hot_keys(changes, copies, "inventory_id", hot_keys(t["rental"].select("inventory_id"), "inventory_id"))
        .groupBy(*film, utc_date(F.col("at")).alias("day"), "at").agg(F.sum("change").alias("change"))
    )
    days = moments.groupBy(*film, "day").agg(F.sum("change").alias("change"))
    carried = days.select(*film, "day", _before("change", film).alias("before"))
    within = Window.partitionBy(*film, "day").orderBy("at")
    held = moments.join(carried, [*film, "day"]).withColumn("held", F.col("before") + F.sum("change").over(within))
    stock = copies.groupBy(*film).agg(F.count(F.lit(1)).alias("copies"))
    # A stretch begins where the last copy goes and ends where one comes back.
    now, earlier = F.col("held") == F.col("copies"), F.col("held") - F.col("change") == F.col("copies")
    turns = held.join(stock, film).withColumn("turn", now.cast("int") - earlier.cast("int")).where("turn != 0")
    left = (F.unix_micros(end) - F.unix_micros("at")).cast("decimal(20,0)")
    return turns.groupBy(*film, "copies").agg(
        F.count(F.when(F.col("turn") == 1, 1)).alias("stockouts"),
        F.floor(F.sum(left * F.col("turn")) / 1_000_000).cast("bigint").alias("seconds_out"),
    )


def _copy_changes(rentals: DataFrame, end: Column) -> DataFrame:
    """The moments before ``end`` at which a copy is taken (change 1) or becomes free (change -1)."""
    start, back = F.col("rental_date"), F.col("return_date")
    kept = F.when(back > start, 1).otherwise(0)
    events = F.array(
        F.struct(start.alias("at"), kept.alias("held"), back.isNull().alias("open")),
        F.struct(F.when(back > start, back).alias("at"), F.lit(-1).alias("held"), F.lit(None).cast("boolean").alias("open")),
    )
    moments = (
        rentals.select("inventory_id", F.inline(events)).where(F.col("at") < end)
        .groupBy("inventory_id", utc_date(F.col("at")).alias("day"), "at")
        .agg(F.sum("held").alias("held"), F.max("open").alias("open"))
    )
    # ``open``: whether the last time the copy was rented, a rental without a return began.
    last_open = F.max_by("open", F.when(F.col("open").isNotNull(), F.col("at")))
    days = moments.groupBy("inventory_id", "day").agg(F.sum("held").alias("held"), last_open.alias("open"))
    earlier = Window.partitionBy("inventory_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(
        "inventory_id", "day", _before("held", ["inventory_id"]).alias("held_before"),
        F.coalesce(F.last("open", ignorenulls=True).over(earlier), F.lit(False)).alias("open_before"),
    )
    within = Window.partitionBy("inventory_id", "day").orderBy("at")
    so_far = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_open = F.coalesce(F.last("open", ignorenulls=True).over(so_far), F.col("open_before"))
    taken = ((F.col("held_before") + F.sum("held").over(so_far) > 0) | is_open).cast("int")
    taken_before = ((F.col("held_before") > 0) | F.col("open_before")).cast("int")
    states = moments.join(carried, ["inventory_id", "day"]).select("inventory_id", "day", "at", taken.alias("taken"), taken_before.alias("first"))
    change = F.col("taken") - F.coalesce(F.lag("taken").over(within), F.col("first"))
    return states.select("inventory_id", "at", change.alias("change")).where("change != 0")


def _before(change: str, keys: list[str]) -> Column:
    """The sum of ``change`` over the earlier days of a key."""
    earlier = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(change).over(earlier), F.lit(0))
