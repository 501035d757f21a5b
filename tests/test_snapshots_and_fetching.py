"""Snapshots of the lake, paging without a known end, and files landed twice."""

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from saleslake import jobs
from saleslake.plans.fetch import fetch_until_last_page, fetched_pages
from saleslake.plans.layout import Zones
from saleslake.plans.relanded import relanded_files, stage_once
from tests.conftest import data

DAYS = [dt.date(2023, 11, d) for d in (1, 2, 3)]


def sales(spark, *rows):
    return spark.createDataFrame([(DAYS[d], c, "2023-11-01", "p", n) for d, c, n in rows], "ds date, client string, purchase_date string, product string, price long")


def held(df):
    return Counter((DAYS.index(r["ds"]), r["client"], r["price"]) for r in df.collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_monthly_snapshots_add_up_to_the_daily_totals(spark, folder):
    changes = jobs.lake_snapshots(spark, data(folder))
    sums = changes.groupBy("ds").agg(F.sum(F.col("added_records") - F.col("removed_records")), F.max_by("records", "snapshot_month"))
    totals = {r["ds"]: r["sales"] for r in jobs.sales_daily_totals(spark, data(folder)).collect() if r["sales"]}
    found = [tuple(r) for r in sums.collect()]
    assert {d: n for d, n, _ in found if n} == totals and all(n == last for _, n, last in found)
    assert changes.select("snapshot_month").distinct().count() > 1


def test_pages_are_fetched_until_the_last(spark, scratch):
    # Made-up answers: day 0 has 7 pages, of which 2 fails twice and 5 always; day 1 has none; day 2 has one.
    def connect(token):
        def fetch(ds, page, request):
            if page > {1: 7, 2: 0, 3: 1}[ds.day]:
                return 404, "no such page"
            if ds.day == 1 and (page == 5 or page == 2 and request < 3):
                return (500, "busy") if request % 2 else (200, "[1,")
            return 200, json.dumps([{"client": "a", "purchase_date": "2023-11-01", "product": "p", "price": 1}] * (page % 3) + [{}])

        return fetch

    days = spark.createDataFrame([(d,) for d in DAYS + DAYS[:1]], "ds date")
    got = fetch_until_last_page(spark, days, connect, "made-up", scratch, wait=0.0, prepare=lambda r: r)
    pages = {(r["ds"].day, r["page"]): tuple(r)[2:] for r in fetched_pages(got).collect()}
    good = {(1, p): (1, True, p % 3 + 1, p % 3) for p in (1, 3, 4, 6, 7)}
    assert pages == good | {(1, 2): (3, True, 3, 2), (1, 5): (4, False, None, None), (3, 1): (1, True, 2, 1)}
    assert got.count() == 5 + 3 + 4 + 1
    with pytest.raises(ValueError, match="token"):
        fetch_until_last_page(spark, days, connect, "", scratch)
    assert fetch_until_last_page(spark, days.where("ds is null"), connect, "made-up", f"{scratch}/none").count() == 0


def test_files_landed_again_are_staged_once(spark, scratch):
    a, b = '{"client":"\\u00e4","purchase_date":"d","product":"p","price":1}', '{"price": 2, "client":"b","purchase_date":"d","product":"p"}'
    files = {
        "x/first.json": f"[{a},{b},{b}]", "x/lines.json": f"{b}\n" + a.replace("\\u00e4", "ä") + f"\n\n{b}", "y/reordered.json": f"[{b},{b},{a}]",
        "x/fewer.json": f"[{a},{b}]", "x/other_repeat.json": f"[{a},{a},{b}]", "x/empty.json": "[]", "x/none.json": "", "x/broken.json": "[",
    }
    rows = [(p, DAYS[0], c, dt.datetime(2023, 11, 1, i // 2)) for i, (p, c) in enumerate(files.items())]
    table = spark.createDataFrame(rows, "file_path string, ds date, content string, modified_at timestamp")
    assert {tuple(r) for r in relanded_files(table).collect()} == {("x/lines.json", "x/first.json", 3), ("y/reordered.json", "x/first.json", 3)}
    staged, again = stage_once(spark, table, Zones.under(scratch))
    assert again.count() == 2 and staged.records.count() == 8
