"""Audits of the rental store: copies rented out twice at a time, revenue by customers' home city."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saleslake.functions.timeutil import utc_date
from saleslake.operators.rental import MONEY, current_payments, distinct_rentals

Tables = Mapping[str, DataFrame]


def double_rented_copies(rental: DataFrame) -> DataFrame:
    """Copies that at least two rentals held at the same moment: inventory_id, most_at_once,
    clashing_rentals and first_clash_at.

    A rental holds its copy from rental_date up to, but not including, return_date, or for good without
    one. Starts and ends are counted per copy and moment, and a running sum gives the rentals out at that
    moment. The sum is taken per copy and day, with what earlier days leave carried in, so a copy with a
    large share of all rentals is spread over as many tasks as it has days.
    """
    held = distinct_rentals(rental, ["rental_id", "inventory_id", "rental_date", "return_date"]).where(
        F.col("return_date").isNull() | (F.col("return_date") > F.col("rental_date"))
    )
    forever = F.lit("9999-12-31").cast("timestamp")
    events = F.array(
        F.struct(F.col("rental_date").alias("at"), F.lit(1).alias("starts"), F.lit(0).alias("ends"),
                 F.coalesce("return_date", forever).alias("until")),
        F.struct(F.col("return_date").alias("at"), F.lit(0).alias("starts"), F.lit(1).alias("ends"),
                 F.lit(None).cast("timestamp").alias("until")),
    )
    moments = (
        held.select("inventory_id", F.inline(events)).where(F.col("at").isNotNull())
        .groupBy("inventory_id", utc_date(F.col("at")).alias("day"), "at")
        .agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"), F.max("until").alias("until"))
    )
    next_start = F.min(F.when(F.col("starts") > 0, F.col("at")))
    days = moments.groupBy("inventory_id", "day").agg(F.sum(F.col("starts") - F.col("ends")).alias("change"), next_start.alias("first_start"))
    by_day = Window.partitionBy("inventory_id").orderBy("day")
    # What comes next is looked up backwards: a frame that ends with the partition is summed up anew for every row.
    later_days = Window.partitionBy("inventory_id").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(
        "inventory_id", "day",
        F.coalesce(F.sum("change").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.min("first_start").over(later_days).alias("later_start"),
    )
    within = Window.partitionBy("inventory_id", "day").orderBy("at")
    later_moments = Window.partitionBy("inventory_id", "day").orderBy(F.desc("at")).rowsBetween(Window.unboundedPreceding, -1)
    out = moments.join(carried, ["inventory_id", "day"]).select(
        "inventory_id", "at", "starts", "until",
        (F.col("before") + F.sum(F.col("starts") - F.col("ends")).over(within)).alias("held"),
        F.coalesce(next_start.over(later_moments), "later_start").alias("next_start"),
    ).where(F.col("starts") > 0)
    # A rental alone at its start clashes if the next one starts before its return.
    alone = F.col("held") == 1
    clashing = F.when(~alone, F.col("starts")).when(F.col("next_start") < F.col("until"), F.lit(1)).otherwise(F.lit(0))
    return out.groupBy("inventory_id").agg(
        F.max("held").cast("bigint").alias("most_at_once"), F.sum(clashing).cast("bigint").alias("clashing_rentals"),
        F.min(F.when(~alone, F.col("at"))).alias("first_clash_at"),
    ).where(F.col("most_at_once") >= 2)


def store_revenue_by_city(t: Tables) -> DataFrame:
    """Current payments by the store of the rented copy and the home city of the customer who paid.

    Store and city are null where a link is missing, so no payment is lost. Payments are summed per copy
    and customer before the copies are looked up, and per store and customer before the cities are.
    """
    paid = current_payments(t["payment"]).select("rental_id", "customer_id", "amount")
    rentals = distinct_rentals(t["rental"], ["rental_id", "inventory_id"])
    sums = [F.sum("payments").alias("payments"), F.sum("revenue").alias("revenue")]
    per_copy = paid.join(rentals, "rental_id", "left").groupBy("inventory_id", "customer_id").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("revenue")
    )
    per_store = per_copy.join(t["inventory"].select("inventory_id", "store_id"), "inventory_id", "left").groupBy("store_id", "customer_id").agg(*sums)
    homes = (
        t["store_customer"].select("customer_id", "address_id")
        .join(t["address"].select("address_id", "city_id"), "address_id")
        .join(t["city"].select("city_id", "city"), "city_id").select("customer_id", "city_id", "city")
    )
    return per_store.join(homes, "customer_id", "left").groupBy("store_id", "city_id", "city").agg(
        F.count_distinct("customer_id").alias("customers"), *sums
    ).select(
        F.col("store_id").cast("int").alias("store_id"), "city_id", "city", "customers", F.col("payments").cast("bigint").alias("payments"),
        F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue"),
    )
