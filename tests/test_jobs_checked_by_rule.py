"""Queries whose result SQL cannot state, checked against plain Python or against other queries."""

import json
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from saleslake import jobs
from tests.conftest import data

FOLDER = data("sf0.01")


def _latest_good_pages(folder):
    """Latest response per (ds, page) and its JSON array, by Python's json module."""
    latest = {}
    for r in pq.read_table(f"{folder}/sales_pages.parquet").to_pylist():
        k = (r["ds"], r["page"])
        if k not in latest or r["fetched_at"] > latest[k]["fetched_at"]:
            latest[k] = r
    good = {}
    for k, r in latest.items():
        if r["status"] != 200 or r["body"] is None:
            continue
        try:
            v = json.loads(r["body"])
        except ValueError:
            continue
        if isinstance(v, list):
            good[k] = v
    return latest, good


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_extract_lands_every_element_of_good_pages(spark, dataset):
    folder = data(dataset)
    _, good = _latest_good_pages(folder)
    want = Counter()
    for (ds, page), elems in good.items():
        for i, e in enumerate(elems):
            want[(ds, page, i)] = e
    got = {(r.ds, r.page, r.pos): json.loads(r.record) for r in jobs.extract_to_raw(spark, folder).collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == want[k] for k in want)


def test_catch_up_runs_exactly_the_missing_days(spark):
    missing = {r.ds for r in jobs.missing_run_days(spark, FOLDER).collect()}
    ran = {r.ds for r in jobs.catch_up_missing_days(spark, FOLDER).collect()}
    assert ran == missing and ran


def test_daily_run_of_the_hot_day(spark):
    latest, good = _latest_good_pages(FOLDER)
    day = [r for r in jobs.daily_sales_run(spark, FOLDER).collect()]
    assert len(day) == 1
    r = day[0]
    pages = [k for k in latest if str(k[0]) == "2023-11-24"]
    landed = sum(len(good[k]) for k in pages if k in good)
    staged = {x.ds: x.sales for x in jobs.sales_daily_totals(spark, FOLDER).collect()}
    assert r.failed_pages == sum(1 for k in pages if k not in good)
    assert r.records_landed == landed
    assert r.records_staged == staged[r.ds]
    assert r.records_rejected == landed - staged[r.ds]
    assert r.lake_files >= 1


def test_lake_listing_lists_each_published_day(spark):
    days = {r.ds for r in jobs.raw_to_staging(spark, FOLDER).select("ds").distinct().collect()}
    listing = jobs.lake_listing(spark, FOLDER).collect()
    assert {r.partition_dir for r in listing} == {f"year={d:%Y}/month={d:%m}/day={d:%d}" for d in days}
    assert all(r.files >= 1 and r.bytes > 0 for r in listing)


def test_report_suite_holds_the_nine_reports(spark):
    suite = jobs.rental_report_suite(spark, FOLDER)
    names = {
        "films_per_category", "films_per_category_id", "top_rented_actors", "actor_rental_ranking",
        "top_revenue_category", "category_revenue_ranking", "unstocked_films", "unstocked_titles",
        "top_actors_in_category",
    }
    rows = suite.collect()
    assert {r.report for r in rows} == names
    for name in names:
        df = getattr(jobs, name)(spark, FOLDER)
        want = Counter(r[0] for r in df.select(F.to_json(F.struct(*df.columns))).collect())
        assert Counter(r.row for r in rows if r.report == name) == want
