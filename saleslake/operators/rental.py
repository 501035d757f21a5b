"""Rental-store analytics: payments, rentals, copies, stores and categories.

Conventions shared by these operators:

- current payments: per payment_id the version with the latest last_update (``max_by`` in a hash
  aggregation, so each map task sends one candidate per id);
- distinct rentals: rows equal in rental_id are identical copies, so one row per rental_id;
- distinct film_category pairs: identical bridge rows are one.

Money sums stay decimal and are cast to DECIMAL(15,2). Sums are taken per rental, per copy and per
film before each join, so no join sees the fan-out of the full chain and the hot copy is folded by
partial aggregation before its shuffle.
"""

from __future__ import annotations

import sys

import datetime as _dt
import unicodedata
from collections.abc import Mapping

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saleslake.functions.timeutil import hours_between, plus_days, utc_date, utc_month
from saleslake.operators.ranking import dense_rank_desc
from saleslake.operators.skew import hot_keys, join_splitting_hot_keys

Tables = Mapping[str, DataFrame]
MONEY = "decimal(15,2)"
PAYMENT_COLUMNS = ["payment_id", "customer_id", "staff_id", "rental_id", "amount", "payment_date", "last_update"]


def current_payments(payment: DataFrame) -> DataFrame:
    """Merge payment versions: per payment_id the row with the latest last_update, all columns as
    stored. Applying it again, or to the table plus older versions, gives the same rows.

    No two versions of a payment share last_update. Every column is picked by itself: single values of
    fixed width can be updated in place, which a hash aggregation needs, and a struct of them can't.
    """
    others = [c for c in PAYMENT_COLUMNS if c != "payment_id"]
    return (
        payment.groupBy("payment_id")
        .agg(*[F.max_by(c, "last_update").alias(c) for c in others])
    )


def distinct_rentals(rental: DataFrame, columns: list[str] | None = None) -> DataFrame:
    cols = columns or rental.columns
    if "rental_id" not in cols:
        cols = ["rental_id", *cols]
    return rental.select(*cols).dropDuplicates(["rental_id"])


def distinct_film_categories(film_category: DataFrame) -> DataFrame:
    return film_category.select("film_id", "category_id").distinct()


def payment_latest_version(t: Tables) -> DataFrame:
    return current_payments(t["payment"]).select(*PAYMENT_COLUMNS)


def unpaid_rentals(t: Tables) -> DataFrame:
    paid = t["payment"].select("rental_id").where(F.col("rental_id").isNotNull())
    rentals = distinct_rentals(t["rental"], ["rental_id", "rental_date", "inventory_id", "customer_id"])
    return rentals.join(paid, "rental_id", "left_anti")


def orphan_payments(t: Tables) -> DataFrame:
    cur = current_payments(t["payment"]).select("payment_id", "rental_id", "customer_id", "amount")
    known = t["rental"].select("rental_id").distinct()
    no_id = cur.where(F.col("rental_id").isNull()).withColumn("reason", F.lit("no_rental_id"))
    unknown = (
        cur.where(F.col("rental_id").isNotNull()).join(known, "rental_id", "left_anti")
        .withColumn("reason", F.lit("unknown_rental"))
    )
    cols = ["payment_id", "rental_id", "customer_id", "amount", "reason"]
    return no_id.select(*cols).unionByName(unknown.select(*cols))


def _payments_per_rental(t: Tables, month: bool = False) -> DataFrame:
    """Current non-null payment amounts summed per rental_id (and per UTC payment month)."""
    cur = current_payments(t["payment"]).where(F.col("amount").isNotNull() & F.col("rental_id").isNotNull())
    keys = ["rental_id"] + (["pay_month"] if month else [])
    if month:
        cur = cur.withColumn("pay_month", utc_month(F.col("payment_date")))
    return cur.groupBy(*keys).agg(F.sum("amount").alias("s"), F.count("amount").alias("c"))


def _revenue_by_category(t: Tables, extra: list[str]) -> DataFrame:
    """Current-payment revenue per category_id and ``extra`` keys ('pay_month', 'store_id')."""
    month = "pay_month" in extra
    per_rental = _payments_per_rental(t, month)
    rentals = distinct_rentals(t["rental"], ["rental_id", "inventory_id"])
    copy_keys = ["inventory_id"] + (["pay_month"] if month else [])
    per_copy = rentals.join(per_rental, "rental_id").groupBy(*copy_keys).agg(F.sum("s").alias("s"), F.sum("c").alias("c"))
    inv = t["inventory"].select("inventory_id", "film_id", "store_id").where(F.col("film_id").isNotNull())
    film_keys = ["film_id"] + extra
    per_film = inv.join(per_copy, "inventory_id").groupBy(*film_keys).agg(F.sum("s").alias("s"), F.sum("c").alias("c"))
    fc = distinct_film_categories(t["film_category"])
    return fc.join(per_film, "film_id").groupBy("category_id", *extra).agg(F.sum("s").alias("s"), F.sum("c").alias("c"))


def category_monthly_revenue(t: Tables) -> DataFrame:
    per_cat = _revenue_by_category(t, ["pay_month"])
    return (
        t["category"].select("category_id", "name").join(per_cat, "category_id")
        .groupBy("name", "pay_month")
        .agg(F.sum("s").cast(MONEY).alias("revenue"), F.sum("c").cast("bigint").alias("payments"))
    )


def category_month_rank(t: Tables) -> DataFrame:
    """Category names ranked by revenue within each month (ties share a rank, the next rank skips),
    with the share of the month's total. A month holds one row per category name, so the window
    partitions are small."""
    m = category_monthly_revenue(t)
    w = Window.partitionBy("pay_month")
    return m.select(
        "name", "pay_month", "revenue",
        F.rank().over(w.orderBy(F.desc("revenue"))).cast("int").alias("revenue_rank"),
        (F.col("revenue").cast("double") / F.sum(F.col("revenue").cast("double")).over(w)).alias("share"),
    )


def category_revenue_by_store(t: Tables) -> DataFrame:
    per_cat = _revenue_by_category(t, ["store_id"])
    return (
        t["category"].select("category_id", "name").join(per_cat, "category_id")
        .groupBy("store_id", "name")
        .agg(F.sum("s").cast(MONEY).alias("revenue"), F.sum("c").cast("bigint").alias("payments"))
    )


def film_revenue_ranking(t: Tables) -> DataFrame:
    """Films with at least one rental, their distinct rentals and current-payment revenue (0.00 when
    none), dense-ranked by revenue."""
    per_rental = _payments_per_rental(t).select("rental_id", "s")
    rentals = distinct_rentals(t["rental"], ["rental_id", "inventory_id"])
    per_copy = (
        rentals.join(per_rental, "rental_id", "left")
        .groupBy("inventory_id").agg(F.count(F.lit(1)).alias("rentals"), F.sum("s").alias("s"))
    )
    inv = t["inventory"].select("inventory_id", "film_id").where(F.col("film_id").isNotNull())
    per_film = inv.join(per_copy, "inventory_id").groupBy("film_id").agg(
        F.sum("rentals").cast("bigint").alias("rentals"),
        F.coalesce(F.sum("s"), F.lit(0)).cast(MONEY).alias("revenue"),
    )
    films = t["film"].select("film_id", "title").join(per_film, "film_id")
    return dense_rank_desc(films, "revenue", "revenue_rank").select(
        "film_id", "title", "rentals", "revenue", "revenue_rank"
    )


def customer_spend_summary(t: Tables) -> DataFrame:
    rentals = distinct_rentals(t["rental"], ["rental_id", "customer_id", "rental_date"]).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rentals"), F.max("rental_date").alias("last_rental")
    )
    pays = current_payments(t["payment"]).groupBy("customer_id").agg(
        F.sum("amount").alias("spend"), F.count("amount").alias("payments")
    )
    return rentals.join(pays, "customer_id", "full").select(
        "customer_id",
        F.coalesce("rentals", F.lit(0)).cast("bigint").alias("rentals"),
        "last_rental",
        F.coalesce("spend", F.lit(0)).cast(MONEY).alias("spend"),
        F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
    )


def inventory_utilization(t: Tables) -> DataFrame:
    """Distinct rentals per copy, every copy included, with the share of all rentals of known copies.

    The total is one number, computed by an aggregation and passed back as a literal.
    """
    inv = t["inventory"].select("inventory_id", "film_id", "store_id")
    per_copy = distinct_rentals(t["rental"], ["rental_id", "inventory_id"]).groupBy("inventory_id").agg(
        F.count(F.lit(1)).alias("rentals")
    )
    known = per_copy.join(inv.select("inventory_id"), "inventory_id", "left_semi")
    total = known.agg(F.sum("rentals")).first()[0] or 0
    out = inv.join(per_copy, "inventory_id", "left").withColumn("rentals", F.coalesce("rentals", F.lit(0)).cast("bigint"))
    share = F.col("rentals") / F.lit(float(total)) if total else F.lit(None).cast("double")
    return out.select("inventory_id", "film_id", "store_id", "rentals", share.alias("share"))


def store_stock_summary(t: Tables) -> DataFrame:
    return t["inventory"].groupBy("store_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("film_id").alias("films"),
        F.count(F.when(F.col("film_id").isNull(), 1)).alias("copies_without_film"),
    )


def _day_span(days: DataFrame, col: str, start=None, end=None) -> DataFrame:
    """Every day from ``start`` to ``end`` (or the min and max of ``days.col``), as column ``col``."""
    if start is not None and end is not None:
        bounds = days.sparkSession.range(1).select(F.lit(start).cast("date").alias("lo"), F.lit(end).cast("date").alias("hi"))
    else:
        bounds = days.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).where(F.col("lo").isNotNull())
    return bounds.select(F.explode(F.sequence("lo", "hi")).alias(col))


def rental_daily_rolling(t: Tables, window_days: int = 7) -> DataFrame:
    """Rentals per UTC day from the first to the last rental day, with a trailing total.

    The trailing total sends each day's count to itself and the next ``window_days - 1`` days and sums
    per target day, so no window moves all days into one task.
    """
    daily = distinct_rentals(t["rental"], ["rental_id", "rental_date"]).groupBy(
        utc_date(F.col("rental_date")).alias("rental_day")
    ).agg(F.count(F.lit(1)).alias("rentals"))
    span = _day_span(daily, "rental_day")
    spread = daily.select(
        "rental_day", "rentals", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1))).alias("k")
    ).select(F.date_add("rental_day", F.col("k")).alias("rental_day"), "rentals").groupBy("rental_day").agg(F.sum("rentals").alias("rolling_7d"))
    return (
        span.join(daily, "rental_day", "left").join(spread, "rental_day", "left")
        .select(
            "rental_day",
            F.coalesce("rentals", F.lit(0)).cast("bigint").alias("rentals"),
            F.coalesce("rolling_7d", F.lit(0)).cast("bigint").alias("rolling_7d"),
        )
    )


def copies_out_per_day(t: Tables, first: str | _dt.date = "2023-10-01", last: str | _dt.date = "2023-12-31") -> DataFrame:
    """Rentals still out at each day's end (next UTC midnight) and rentals started that day.

    out(d) = rentals started on or before d minus rentals returned on or before d. Both are running
    sums of per-day event counts; the running sum is taken over days, a table bounded by the calendar
    span rather than by the number of rentals.
    """
    r = distinct_rentals(t["rental"], ["rental_id", "rental_date", "return_date"]).where(
        F.col("return_date").isNull() | (F.col("return_date") >= F.col("rental_date"))
    )
    events = (
        r.select(utc_date(F.col("rental_date")).alias("d"), F.lit(1).alias("start"), F.lit(0).alias("ret"))
        .unionByName(
            r.where(F.col("return_date").isNotNull()).select(
                utc_date(F.col("return_date")).alias("d"), F.lit(0).alias("start"), F.lit(1).alias("ret")
            )
        )
        .groupBy("d").agg(F.sum("start").alias("started"), F.sum("ret").alias("returned"))
    )
    lo = F.lit(first).cast("date")
    # Everything before the first day collapses into one row dated the day before it.
    folded = events.select(
        F.when(F.col("d") < lo, F.date_sub(lo, 1)).otherwise(F.col("d")).alias("on_day"), "started", "returned"
    ).groupBy("on_day").agg(F.sum("started").alias("started"), F.sum("returned").alias("returned"))
    first_day = _dt.date.fromisoformat(str(first)) - _dt.timedelta(days=1)
    days = _day_span(events, "on_day", first_day.isoformat(), str(last))
    # One row per calendar day of the span: running sums over it are bounded by the calendar.
    w = Window.orderBy("on_day").rowsBetween(Window.unboundedPreceding, 0)
    filled = days.join(folded, "on_day", "left").select(
        "on_day",
        (F.coalesce(F.sum("started").over(w), F.lit(0)) - F.coalesce(F.sum("returned").over(w), F.lit(0))).alias("out"),
        "started",
    )
    return filled.where(F.col("on_day") >= lo).select(
        "on_day",
        F.col("out").cast("bigint").alias("copies_out"),
        F.coalesce("started", F.lit(0)).cast("bigint").alias("started"),
    )


def return_time_by_category(t: Tables) -> DataFrame:
    r = distinct_rentals(t["rental"], ["rental_id", "inventory_id", "rental_date", "return_date"]).where(
        F.col("return_date").isNotNull() & (F.col("return_date") >= F.col("rental_date"))
    ).withColumn("h", hours_between(F.col("return_date"), F.col("rental_date")))
    per_copy = r.groupBy("inventory_id").agg(F.count(F.lit(1)).alias("n"), F.sum("h").alias("s"), F.max("h").alias("m"))
    inv = t["inventory"].select("inventory_id", "film_id").where(F.col("film_id").isNotNull())
    per_film = inv.join(per_copy, "inventory_id").groupBy("film_id").agg(
        F.sum("n").alias("n"), F.sum("s").alias("s"), F.max("m").alias("m")
    )
    per_cat = distinct_film_categories(t["film_category"]).join(per_film, "film_id").groupBy("category_id").agg(
        F.sum("n").alias("n"), F.sum("s").alias("s"), F.max("m").alias("m")
    )
    return (
        t["category"].select("category_id", "name").join(per_cat, "category_id")
        .groupBy("name").agg(F.sum("n").alias("n"), F.sum("s").alias("s"), F.max("m").alias("max_hours"))
        .select("name", F.col("n").cast("bigint").alias("returned"), (F.col("s") / F.col("n")).alias("mean_hours"), "max_hours")
    )


def hot_copies(t: Tables) -> list:
    """Copies holding a large share of all rental rows, to be joined apart (see operators.skew)."""
    return hot_keys(t["rental"].select("inventory_id"), "inventory_id")


def repeat_film_rentals(t: Tables) -> DataFrame:
    r = distinct_rentals(t["rental"], ["rental_id", "inventory_id", "customer_id", "rental_date"])
    inv = t["inventory"].select("inventory_id", "film_id").where(F.col("film_id").isNotNull())
    return (
        join_splitting_hot_keys(r, inv, "inventory_id", hot_copies(t))
        .groupBy("customer_id", "film_id")
        .agg(F.count(F.lit(1)).alias("times"), F.min("rental_date").alias("first_rental"), F.max("rental_date").alias("last_rental"))
        .where(F.col("times") >= 2)
    )


def overdue_rentals(t: Tables, as_of: str = "2024-01-01 00:00:00") -> DataFrame:
    """Rentals returned after their due time, or still out with the due time before ``as_of`` (UTC).
    due = rental_date + rental_duration days; hours_late are whole hours, truncated."""
    asof = F.timestamp_micros(F.lit(_utc_micros(as_of)))
    r = distinct_rentals(t["rental"], ["rental_id", "customer_id", "inventory_id", "rental_date", "return_date"])
    # Films join the copies, not the rentals: all rentals of a hot copy are rentals of one film.
    copies = t["inventory"].select("inventory_id", "film_id").join(t["film"].select("film_id", "rental_duration"), "film_id")
    j = join_splitting_hot_keys(r, copies, "inventory_id", hot_copies(t)).withColumn(
        "due", plus_days(F.col("rental_date"), F.col("rental_duration"))
    )
    late = (F.col("return_date") > F.col("due")) | (F.col("return_date").isNull() & (F.col("due") < asof))
    end = F.coalesce(F.col("return_date"), asof)
    return j.where(late).select(
        "rental_id", "customer_id", "film_id", "due", F.col("return_date").alias("returned"),
        F.floor((F.unix_micros(end) - F.unix_micros(F.col("due"))) / F.lit(3_600_000_000)).cast("bigint").alias("hours_late"),
    )


def _utc_micros(text: str) -> int:
    ts = _dt.datetime.fromisoformat(text)
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=_dt.timezone.utc)
    return int(ts.timestamp() * 1_000_000)


def films_in_multiple_categories(t: Tables) -> DataFrame:
    """Films filed under at least two existing categories. A film has at most as many categories as
    the store has, so its name list is bounded by the category table."""
    cats = t["category"].select("category_id", "name")
    pairs = distinct_film_categories(t["film_category"]).join(cats, "category_id")
    multi = pairs.groupBy("film_id").agg(
        F.count(F.lit(1)).alias("categories"), F.array_sort(F.collect_list("name")).alias("names")
    ).where(F.col("categories") >= 2)
    return multi.join(t["film"].select("film_id", "title"), "film_id", "left").select(
        "film_id", "title", "categories", "names"
    )


def duplicate_bridge_rows(t: Tables) -> DataFrame:
    """Bridge pairs stored more than once or pointing at a missing parent, for both bridges."""

    def report(bridge: str, df: DataFrame, left: str, right: str, lparent: DataFrame, rparent: DataFrame) -> DataFrame:
        pairs = df.groupBy(left, right).agg(F.count(F.lit(1)).alias("copies"))
        lp = lparent.select(F.col(left).alias("_l")).distinct().withColumn("_lok", F.lit(True))
        rp = rparent.select(F.col(right).alias("_r")).distinct().withColumn("_rok", F.lit(True))
        j = (
            pairs.join(lp, pairs[left] == lp["_l"], "left")
            .join(rp, pairs[right] == rp["_r"], "left")
            .withColumn("orphan", F.col("_lok").isNull() | F.col("_rok").isNull())
        )
        return j.where((F.col("copies") > 1) | F.col("orphan")).select(
            F.lit(bridge).alias("bridge"),
            F.col(left).cast("bigint").alias("left_id"),
            F.col(right).cast("bigint").alias("right_id"),
            "copies", "orphan",
        )

    fa = report("film_actor", t["film_actor"], "actor_id", "film_id", t["actor"], t["film"])
    fc = report("film_category", t["film_category"], "film_id", "category_id", t["film"], t["category"])
    return fa.unionByName(fc)


# Functions of this module that run in Python on executors are shipped by value, so executors
# need only pandas and pyarrow, not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(T.StringType())
def _normal_title(s: pd.Series) -> pd.Series:
    """Unicode NFC, surrounding white space removed, full case folding."""
    return s.map(lambda x: None if x is None else unicodedata.normalize("NFC", x).strip().casefold())


def title_variants(t: Tables) -> DataFrame:
    """Normal forms held by at least two distinct stored titles. NFC and full case folding have no
    built-in Spark expression, so only the normal form runs in an Arrow-batched pandas function; the
    grouping stays in Spark."""
    f = t["film"].select("title").withColumn("norm_title", _normal_title(F.col("title")))
    return (
        f.groupBy("norm_title")
        .agg(F.count_distinct("title").alias("variants"), F.count(F.lit(1)).alias("films"))
        .where(F.col("variants") >= 2)
    )


def rental_dump_check(t: Tables) -> DataFrame:
    """Per store table: rows, identical duplicate rows, null keys and rows with a dangling reference."""
    keys = {
        "category": ["category_id"], "film": ["film_id"], "actor": ["actor_id"],
        "film_actor": ["actor_id", "film_id"], "film_category": ["film_id", "category_id"],
        "inventory": ["inventory_id"], "rental": ["rental_id"], "payment": ["payment_id"],
    }
    refs = {
        "film_category": [("film_id", "film"), ("category_id", "category")],
        "film_actor": [("film_id", "film"), ("actor_id", "actor")],
        "inventory": [("film_id", "film")],
        "rental": [("inventory_id", "inventory")],
        "payment": [("rental_id", "rental")],
    }
    parent_key = {"film": "film_id", "category": "category_id", "actor": "actor_id", "inventory": "inventory_id", "rental": "rental_id"}
    out = []
    for name, key_cols in keys.items():
        df = t[name]
        cols = df.columns
        flagged = df
        orphan = F.lit(False)
        for i, (col, parent) in enumerate(refs.get(name, [])):
            pk = parent_key[parent]
            marker = f"_ok{i}"
            p = t[parent].select(F.col(pk).alias(f"_k{i}")).distinct().withColumn(marker, F.lit(True))
            flagged = flagged.join(p, flagged[col] == p[f"_k{i}"], "left")
            orphan = orphan | (F.col(col).isNotNull() & F.col(marker).isNull())
        null_key = F.lit(False)
        for k in key_cols:
            null_key = null_key | F.col(k).isNull()
        # Identical rows carry identical flags, so grouping on all columns counts both at once.
        groups = flagged.groupBy(*cols).agg(
            F.count(F.lit(1)).alias("n"),
            F.count(F.when(null_key, 1)).alias("nk"),
            F.count(F.when(orphan, 1)).alias("orph"),
        )
        out.append(
            groups.agg(
                F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"),
                F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"),
                F.coalesce(F.sum("nk"), F.lit(0)).cast("bigint").alias("null_keys"),
                F.coalesce(F.sum("orph"), F.lit(0)).cast("bigint").alias("orphan_refs"),
            ).select(F.lit(name).alias("table_name"), "row_count", "duplicate_rows", "null_keys", "orphan_refs")
        )
    result = out[0]
    for df in out[1:]:
        result = result.unionByName(df)
    return result
