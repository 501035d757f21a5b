"""Steps that must stay small however large the tables are."""

import datetime as dt

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from saleslake.operators import audits, graph
from saleslake.plans.fetch import fetch_until_last_page
from saleslake.sources import api
from saleslake.streaming.sales_totals import page_contributions


def plan(df, kind="executedPlan"):
    return getattr(df._jdf.queryExecution(), kind)().toString()


def test_pagerank_rounds_broadcast_nothing(spark, monkeypatch):
    plans, write = [], graph._Rounds.__call__
    monkeypatch.setattr(graph._Rounds, "__call__", lambda self, df: plans.append(plan(df)) or write(self, df))
    bridge = spark.createDataFrame([(1, 1), (2, 1), (2, 2), (3, 2), (4, 3)], "actor_id bigint, film_id bigint")
    assert graph.pagerank(bridge, tol=0.1).count() == 4
    assert plans[3:] and not any("Broadcast" in p for p in plans[3:])


def test_no_window_is_summed_up_anew_for_every_row(spark):
    rentals = spark.createDataFrame([], "rental_id bigint, inventory_id bigint, rental_date timestamp, return_date timestamp")
    assert "unboundedfollowing" not in plan(audits.double_rented_copies(rentals), "analyzed").lower()


def test_records_of_a_page_are_judged_once(spark):
    pages = spark.createDataFrame([], api.RESPONSE_SCHEMA)
    assert plan(page_contributions(pages), "optimizedPlan").count(".valid") == 1


def test_totals_judge_a_record_only_for_what_they_need(spark):
    pages = spark.createDataFrame([], api.RESPONSE_SCHEMA)
    # Once for the verdict, once for the price.
    assert plan(page_contributions(pages), "optimizedPlan").count("missing:client") == 2


def test_answers_are_passed_on_in_small_batches(spark):
    class Requests:
        def withColumn(self, *_):
            return self

        def mapInArrow(self, run, schema):
            return run

    run = api.fetch_pages(Requests(), lambda ds, page: (200, "[]"))
    sent = pa.record_batch([pa.array([dt.date(2023, 5, 1)] * 40), pa.array(range(40), pa.int32())], ["ds", "page"])
    got = list(run([sent]))
    assert [p for b in got for p in b.column("page").to_pylist()] == list(range(40))
    assert max(map(len, got)) <= api.ANSWERS_AT_A_TIME


def test_verdicts_of_each_round_are_kept(spark, scratch):
    days = spark.createDataFrame([(dt.date(2023, 5, 1),)], "ds date")
    connect = lambda token: lambda ds, page: (200, "[]") if page <= 5 else (404, None)
    assert fetch_until_last_page(spark, days, connect, "made-up token", scratch, wait=0).count() == 5
    assert spark.read.parquet(f"{scratch}/verdicts").count() == 12


def test_days_to_fetch_are_read_once(spark, scratch):
    read = spark.sparkContext.accumulator(0)

    def counted(ds):
        read.add(1)
        return ds

    short, long = dt.date(2023, 5, 1), dt.date(2023, 5, 2)
    days = spark.createDataFrame([(short,), (long,), (long,)], "ds date").select(F.udf(counted, "date")("ds").alias("ds"))

    def connect(token):
        # Made-up answers: the first page of the short day never succeeds, so it is retried after the day has ended.
        return lambda ds, page: (404, None) if page > (2 if ds == short else 14) else (500, None) if (ds, page) == (short, 1) else (200, "[]")

    got = fetch_until_last_page(spark, days, connect, "made-up token", scratch, wait=0)
    sent = sorted((r["ds"], r["page"], r["request"]) for r in got.collect())
    assert sent == [(short, 1, n) for n in (1, 2, 3, 4)] + [(short, 2, 1)] + [(long, n, 1) for n in range(1, 15)]
    assert read.value == 3
