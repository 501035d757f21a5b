"""Live per-day sales totals from a stream of API responses.

Each response is judged on arrival (status 200 and a body that is one JSON array) and reduced, with
no explode, to its page's contribution: valid records and their price total, counted over the array
with higher-order functions. A streaming aggregation keeps, per (ds, page), the contribution of the
response with the latest fetched_at seen so far (state in the checkpoint, no watermark, so a
re-fetch weeks after the day still replaces the page, and a failed newer response replaces it with
zero). Each micro-batch upserts the pages it changed into a table keyed by ds and page; a day's total is
the sum over its pages' current contributions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from saleslake.functions.conform import conform_record
from saleslake.functions.jsonparse import array_elements, is_json_array, with_json_value
from saleslake.schemas import SALES_PAGES_SCHEMA
from saleslake.streaming.keyed import KeyedTable, start_upserts

KEYS = ["ds", "page"]


def page_contributions(responses: DataFrame) -> DataFrame:
    """Per response: ds, page, fetched_at, and the count and price total of its valid records (0 when
    the response is not good). Counted over the parsed array with higher-order functions, so no
    record row is materialised."""
    parsed = with_json_value(responses, "body", "__value")
    value = F.col("__value")
    good = (F.col("status") == 200) & is_json_array(value)

    def judged(v: Column) -> Column:
        # Every field of a verdict judges the record by itself, so only those needed here are taken.
        verdict = conform_record(v)
        return F.struct(verdict["valid"].alias("valid"), verdict["price"].alias("price"))

    verdicts = F.transform(array_elements(value), judged)
    prices = F.transform(F.filter(verdicts, lambda c: c["valid"]), lambda c: c["price"])
    # The prices are a column of their own, so that both figures come from one look at the records.
    priced = parsed.select("ds", "page", "fetched_at", F.when(good, prices).otherwise(F.array().cast("array<bigint>")).alias("prices"))
    return priced.select(
        "ds", "page", "fetched_at", F.size("prices").cast("bigint").alias("sales"),
        F.aggregate("prices", F.lit(0).cast("bigint"), lambda acc, p: acc + p).alias("total"),
    )


def start_sales_totals(spark: SparkSession, incoming: str, table: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Stream response files (Parquet, sales_pages columns) from ``incoming`` into the page table."""
    responses = spark.readStream.schema(SALES_PAGES_SCHEMA).parquet(incoming)
    current = (
        page_contributions(responses)
        .groupBy("ds", "page")
        .agg(F.max_by(F.struct("fetched_at", "sales", "total"), "fetched_at").alias("v"))
        .select("ds", "page", "v.fetched_at", "v.sales", "v.total")
    )
    return start_upserts(current, table, KEYS, checkpoint, available_now)


def daily_totals(spark: SparkSession, table: str) -> DataFrame:
    """Current totals per day: ds, sales, price_total, for days with at least one valid record."""
    pages = KeyedTable(spark, table, KEYS).read()
    return (
        pages.groupBy("ds")
        .agg(F.sum("sales").cast("bigint").alias("sales"), F.sum("total").cast("bigint").alias("price_total"))
        .where(F.col("sales") > 0)
    )
