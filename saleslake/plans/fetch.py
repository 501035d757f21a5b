"""From the live sales API to the published lake in one run."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.plans.daily import run_days
from saleslake.plans.lake import read_lake
from saleslake.plans.layout import Zones
from saleslake.schemas import SALES_FIELDS
from saleslake.sources.api import RESPONSE_SCHEMA, Fetch, fetch_pages, judge_pages, judged_records, page_verdicts, resolved_pages
from saleslake.sources.avro import path_exists, SALES_DDL


def fetch_to_lake(spark: SparkSession, requests: DataFrame, connect: Callable[[str], Fetch], token: str, zones: Zones) -> DataFrame:
    """Request every (ds, page) of ``requests`` once and carry the sales into the lake, which is returned.

    ``connect`` makes the fetch function from the token, such as ``partial(http_fetcher, url)``. The
    responses are written before anything reads them, so no later step asks the API again.
    """
    if not token:
        raise ValueError("an API token is required")
    fetched = f"{zones.work}/responses"
    fetch_pages(requests, connect(token)).write.parquet(fetched)
    responses = spark.read.parquet(fetched)
    days = [r[0] for r in responses.select("ds").distinct().collect()]  # bounded by the calendar
    if days:
        run_days(spark, responses, sorted(days), zones)
    if not path_exists(spark, zones.lake):
        return spark.createDataFrame([], f"ds DATE, {SALES_DDL}")
    return read_lake(spark, zones.lake).select("ds", *SALES_FIELDS)


def fetch_until_last_page(spark: SparkSession, days: DataFrame, connect: Callable[[str], Fetch], token: str, folder: str,
                          retries: int = 3, wait: float = 30.0, ended: Column | None = None,
                          prepare: Callable[[DataFrame], DataFrame] = lambda requests: requests.select("ds", "page")) -> DataFrame:
    """All pages of every day in ``days`` (column ds), whose number isn't known: a response table with ``request``.

    Requests go out in rounds, each made from the answers before it. A day gets 4 more pages, then 8 and so on,
    until one answers that the day has ended (``ended``, status 404 unless given). Pages that aren't good are asked
    for again, at most ``retries`` times, after a wait of ``wait`` seconds that doubles each time. A good page is
    never asked for again, and what a round has fetched is written to ``folder`` before it is looked at.

    ``prepare`` makes what the fetch function gets by name from the requests (ds, page, request); it must keep one
    row for each.
    """
    if not token:
        raise ValueError("an API token is required")
    fetch, past_end = connect(token), F.col("status") == 404 if ended is None else ended
    past_end = F.coalesce(past_end, F.lit(False))
    new, first = days.select("ds").distinct(), 1
    again, answers = None, f"{folder}/answers"
    for turn in range(10_000):
        size = 4 << min(turn, 12)
        requests = new.select("ds", F.explode(F.sequence(F.lit(first), F.lit(first + size - 1))).alias("page"), F.lit(1).alias("request"))
        if again is not None:
            requests = requests.unionByName(again)
        # The requests are written first: their number of tries must not depend on a later look at the answers.
        requests.write.parquet(f"{folder}/requests/turn={turn}")
        requests = spark.read.parquet(f"{folder}/requests/turn={turn}")
        if requests.isEmpty():
            break
        sent = prepare(requests)
        fetched = fetch_pages(sent.repartition(spark.sparkContext.defaultParallelism, "ds", "page"), fetch)
        fetched.join(requests, ["ds", "page"]).write.parquet(f"{answers}/turn={turn}")
        # The verdicts are written: the next rounds look at them several times, and each look would parse the bodies again.
        judged = judge_pages(spark.read.parquet(f"{answers}/turn={turn}")).select("ds", "page", "request", "good", past_end.alias("past_end"))
        judged.write.parquet(f"{folder}/verdicts/turn={turn}")
        got = spark.read.parquet(f"{folder}/verdicts/turn={turn}")
        # A day that is still open had new pages in this round, so the rounds before it needn't be read again.
        days_asked = got.groupBy("ds").agg(F.max(F.col("request") == 1).alias("new_pages"), F.max("past_end").alias("past_end"))
        new = days_asked.where(F.col("new_pages") & ~F.col("past_end")).select("ds")
        again = got.where(~F.col("good") & ~F.col("past_end") & (F.col("request") <= retries)).select("ds", "page", (F.col("request") + 1).alias("request"))
        first += size
        slowest = again.agg(F.max("request")).first()[0]
        if slowest:
            time.sleep(wait * 2 ** (slowest - 2))
    if not path_exists(spark, answers):
        return spark.createDataFrame([], f"{RESPONSE_SCHEMA}, request INT")
    return spark.read.parquet(answers).where(~past_end).select("ds", "page", "status", "body", "fetched_at", "request")


def fetched_pages(responses: DataFrame) -> DataFrame:
    """Per page fetched: requests sent for it, whether its last answer was good, and its records and valid sales."""
    sent = responses.groupBy("ds", "page").agg(F.max("request").alias("requests"))
    verdicts = page_verdicts(responses).select("ds", "page", "good", "records")
    sales = judged_records(resolved_pages(responses)).groupBy("ds", "page").agg(F.count(F.when(F.col("valid"), 1)).alias("sales"))
    known = sent.join(verdicts, ["ds", "page"]).join(sales, ["ds", "page"], "left")
    return known.select("ds", "page", F.col("requests").cast("int").alias("requests"), "good", "records",
                        F.when(F.col("good"), F.coalesce("sales", F.lit(0))).alias("sales"))
