"""The ingestion jobs on a hand-made response log: retries, failed days, empty days, reruns, ranges."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from saleslake.plans import daily, lake
from saleslake.plans.extract import extract_to_raw
from saleslake.plans.layout import Zones
from saleslake.plans.staging import raw_to_staging
from saleslake.sources import api

T0 = dt.datetime(2023, 1, 10, tzinfo=dt.timezone.utc)


def rec(client, price, day="2023-01-01", product="p"):
    return {"client": client, "purchase_date": day, "product": product, "price": price}


def responses(spark, rows):
    data = [(dt.date.fromisoformat(d), p, s, b if isinstance(b, (str, type(None))) else json.dumps(b),
             T0 + dt.timedelta(minutes=m)) for d, p, s, b, m in rows]
    return spark.createDataFrame(data, api.RESPONSE_SCHEMA)


FIRST = [
    ("2023-01-01", 1, 200, [rec("a", 1), rec("b", 2)], 0),
    ("2023-01-01", 2, 500, "upstream error", 1),
    ("2023-01-01", 2, 200, [rec("c", 3)], 2),          # a retry that succeeded
    ("2023-01-02", 1, 200, [rec("d", 4, "2023-01-02")], 0),
    ("2023-01-03", 1, 200, [rec("e", 5, "2023-01-03"), {"client": "x"}], 0),
    ("2023-01-04", 1, 200, {"not": "an array"}, 0),
    ("2023-01-04", 2, 200, '[{"client": "f", "purchase_date": "z", "product": "p", "price": 6}', 0),  # cut off
]
SECOND = [
    ("2023-01-01", 1, 200, [rec("a", 1), rec("b", 2)], 0),
    ("2023-01-01", 2, 200, [rec("c", 3)], 2),
    ("2023-01-02", 1, 503, None, 5),                   # every page of the day fails now
    ("2023-01-03", 1, 200, [], 5),                     # the day is really empty now
]


def lake_rows(spark, zones):
    return sorted((str(r.ds), r.client, r.price) for r in lake.read_lake(spark, zones.lake).collect())


def log_rows(df):
    return {str(r.ds): (r.records_landed, r.records_staged, r.records_rejected, r.failed_pages) for r in df.collect()}


def test_backfill_then_rerun(spark, scratch):
    zones = Zones.under(scratch)
    first = daily.backfill_range(spark, responses(spark, FIRST), "2023-01-01", "2023-01-05", zones)
    assert log_rows(first) == {
        "2023-01-01": (3, 3, 0, 0),
        "2023-01-02": (1, 1, 0, 0),
        "2023-01-03": (2, 1, 1, 0),
        "2023-01-04": (0, 0, 0, 2),
        "2023-01-05": (0, 0, 0, 0),
    }
    assert lake_rows(spark, zones) == [
        ("2023-01-01", "a", 1), ("2023-01-01", "b", 2), ("2023-01-01", "c", 3),
        ("2023-01-02", "d", 4), ("2023-01-03", "e", 5)]
    quarantine = spark.read.parquet(zones.quarantine).collect()
    assert [(str(r.ds), r.reason) for r in quarantine] == [("2023-01-03", "missing:purchase_date")]

    again = daily.backfill_range(spark, responses(spark, FIRST), "2023-01-01", "2023-01-05", zones)
    assert log_rows(again) == log_rows(first)
    assert lake_rows(spark, zones) == [
        ("2023-01-01", "a", 1), ("2023-01-01", "b", 2), ("2023-01-01", "c", 3),
        ("2023-01-02", "d", 4), ("2023-01-03", "e", 5)]

    # Rerun with newer responses: 01-02 fails entirely and keeps its records; 01-03 is cleared.
    second = responses(spark, FIRST + SECOND)
    out = daily.rerun_day(spark, second, "2023-01-02", zones)
    assert sorted((str(r.ds), r.client) for r in out.collect()) == [
        ("2023-01-01", "a"), ("2023-01-01", "b"), ("2023-01-01", "c"), ("2023-01-02", "d"), ("2023-01-03", "e")]
    daily.rerun_day(spark, second, "2023-01-03", zones)
    assert lake_rows(spark, zones) == [
        ("2023-01-01", "a", 1), ("2023-01-01", "b", 2), ("2023-01-01", "c", 3), ("2023-01-02", "d", 4)]
    runs = spark.read.parquet(zones.run_log)
    assert runs.where(F.col("ds") == "2023-01-02").orderBy("run_id").select("state").collect()[-1][0] == "failed"


def test_page_failures_and_records(spark):
    resolved = api.resolved_pages(responses(spark, FIRST))
    failures = sorted((str(r.ds), r.page, r.reason) for r in api.page_failures(resolved).collect())
    assert failures == [("2023-01-04", 1, "not_array"), ("2023-01-04", 2, "invalid_json")]
    assert api.page_records(resolved).count() == 6
    limited = api.resolved_pages(responses(spark, FIRST), max_page=1)
    assert limited.where("page > 1").count() == 0


def test_rejects_bad_arguments(spark, scratch):
    zones = Zones.under(scratch)
    r = responses(spark, FIRST)
    with pytest.raises(ValueError):
        daily.backfill_range(spark, r, "2023-01-05", "2023-01-01", zones)
    with pytest.raises(ValueError):
        extract_to_raw(spark, r, [], zones)
    with pytest.raises(ValueError):
        extract_to_raw(spark, r, ["2023-01-01"], Zones.under(scratch).__class__(**{**Zones.under(scratch).__dict__, "raw": ""}))
    with pytest.raises(ValueError):
        lake.read_lake(spark, zones.lake, "2023-02-01", "2023-01-01")


def test_catch_up_runs_only_missing_days(spark, scratch):
    zones = Zones.under(scratch)
    runs = spark.createDataFrame(
        [(1, dt.date(2023, 1, 1), "SUCCESS", 0), (2, dt.date(2023, 1, 2), "success", None),
         (3, dt.date(2023, 1, 3), "failed", 0)],
        "run_id BIGINT, ds DATE, state STRING, failed_pages INT")
    out = daily.catch_up_missing_days(spark, responses(spark, FIRST), runs, "2023-01-01", "2023-01-03", zones)
    assert sorted(str(r.ds) for r in out.collect()) == ["2023-01-02", "2023-01-03"]
    assert sorted({str(r.ds) for r in lake.read_lake(spark, zones.lake).collect()}) == ["2023-01-02", "2023-01-03"]
    # Everything is done now, so a second catch-up runs nothing.
    assert daily.catch_up_missing_days(spark, responses(spark, FIRST), runs, "2023-01-01", "2023-01-03", zones).count() == 0


def test_lake_range_read_prunes_partitions(spark, scratch):
    zones = Zones.under(scratch)
    daily.backfill_range(spark, responses(spark, FIRST), "2023-01-01", "2023-01-03", zones)
    df = lake.read_lake(spark, zones.lake, "2023-01-02", "2023-01-02")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "make_date" in plan
    assert [r.client for r in df.collect()] == ["d"]
    m = lake.manifest(spark, zones.lake).collect()
    assert sorted(r.partition_dir for r in m) == [
        "year=2023/month=01/day=01", "year=2023/month=01/day=02", "year=2023/month=01/day=03"]
    assert all(r.files >= 1 and r.bytes > 0 for r in m)


def fake_api(ds, page):
    """A made-up API for the test: two good pages a day, page 3 fails, day 2 refuses connections."""
    if ds.day == 2:
        return None, None
    if page == 3:
        return 500, "server error"
    return 200, json.dumps([rec(f"c{page}", page, ds.isoformat())])


def test_fetch_pages_on_executors(spark):
    days = spark.createDataFrame([(dt.date(2023, 1, 1),), (dt.date(2023, 1, 2),)], "ds DATE")
    got = api.fetch_pages(api.request_table(days, 3), fake_api, parallelism=2)
    rows = sorted((str(r.ds), r.page, r.status) for r in got.collect())
    assert rows == [("2023-01-01", 1, 200), ("2023-01-01", 2, 200), ("2023-01-01", 3, 500),
                    ("2023-01-02", 1, None), ("2023-01-02", 2, None), ("2023-01-02", 3, None)]
    sales = api.valid_sales(got)
    assert sorted((r.client, r.price) for r in sales.collect()) == [("c1", 1), ("c2", 2)]


def test_http_fetcher_needs_token():
    with pytest.raises(ValueError):
        api.http_fetcher("http://localhost.invalid/sales", "")


BACKFILL_SQL = """
WITH latest AS (
  SELECT * FROM sales_pages
  QUALIFY row_number() OVER (PARTITION BY ds, page ORDER BY fetched_at DESC) = 1
),
judged AS (
  SELECT ds, coalesce(status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) END = 'ARRAY', false) AS good, body
  FROM latest
),
per_day AS (
  SELECT ds, count(*) AS pages, count(*) FILTER (WHERE good) AS good_pages,
         coalesce(sum(CASE WHEN good THEN json_array_length(body) END), 0) AS landed
  FROM judged GROUP BY ds
),
days AS (SELECT CAST(unnest(generate_series(DATE '2023-10-01', DATE '2023-12-31', INTERVAL 1 DAY)) AS DATE) AS ds)
SELECT d.ds, coalesce(p.pages, 0) AS pages, coalesce(p.good_pages, 0) AS good_pages, coalesce(p.landed, 0) AS landed
FROM days d LEFT JOIN per_day p USING (ds)
"""


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_backfill_counts_match_pages(spark, dataset):
    from saleslake import jobs
    from tests.compare import duck
    from tests.conftest import data

    folder = data(dataset)
    got = {r.ds: r for r in jobs.backfill_range(spark, folder).collect()}
    _, rows = duck(folder, BACKFILL_SQL)
    valid = {r.ds: r.sales for r in jobs.sales_daily_totals(spark, folder).collect()}
    assert len(got) == len(rows) == 92
    for ds, pages, good, landed in rows:
        r = got[ds]
        kept_old = pages > 0 and good == 0
        assert r.failed_pages == pages - good
        assert r.records_landed == (0 if kept_old else landed)
        assert r.records_staged == (0 if kept_old else valid.get(ds, 0))
        assert r.records_rejected == r.records_landed - r.records_staged
        assert (r.lake_files >= 1) == (r.records_staged > 0) or kept_old


def test_clean_days_stage_on_a_fresh_zone(spark, scratch):
    zones = Zones.under(scratch)
    rows = [("2023-01-01", 1, 200, [rec("a", 1), rec("b", 2), rec("c", 3)], 0)]
    assert log_rows(daily.daily_sales_run(spark, responses(spark, rows), "2023-01-01", zones)) == {"2023-01-01": (3, 3, 0, 0)}
    assert [r[1:] for r in lake_rows(spark, zones)] == [("a", 1), ("b", 2), ("c", 3)]


def test_raw_files_without_a_bad_record_stage_on_a_fresh_zone(spark, scratch):
    files = spark.createDataFrame([("raw/sales/2023-01-01/a.json", dt.date(2023, 1, 1), json.dumps([rec("a", 1)]))], "file_path string, ds date, content string")
    staged = raw_to_staging(spark, files, Zones.under(scratch))
    assert (staged.records.count(), staged.quarantine.count(), staged.audit.count()) == (1, 0, 1)


def test_a_day_of_failures_before_any_lake_is_logged(spark, scratch):
    rows = [("2023-01-01", 1, 503, None, 0)]
    run = daily.backfill_range(spark, responses(spark, rows), "2023-01-01", "2023-01-02", Zones.under(scratch))
    assert log_rows(run) == {"2023-01-01": (0, 0, 0, 1), "2023-01-02": (0, 0, 0, 0)}


def test_an_array_inside_a_page_is_one_invalid_record(spark, scratch):
    rows = [("2023-01-01", 1, 200, [[rec("a", 1), rec("a", 1)]], 0)]
    assert log_rows(daily.daily_sales_run(spark, responses(spark, rows), "2023-01-01", Zones.under(scratch))) == {"2023-01-01": (1, 0, 1, 0)}


def test_a_rerun_replaces_quarantine_and_listing_too(spark, scratch):
    zones = Zones.under(scratch)
    for body in ([rec("a", 1), {"client": "x"}], [rec("b", 2)], []):
        run = daily.daily_sales_run(spark, responses(spark, [("2023-01-01", 1, 200, body, 0)]), "2023-01-01", zones)
        quarantine = spark.read.schema("record STRING, ds DATE").parquet(zones.quarantine).count()
        assert quarantine == sum(len(r) < 4 for r in body)
    assert run.first().lake_files == 0 and lake.manifest(spark, zones.lake).count() == 0


def test_the_log_counts_attempts_and_gives_each_row_its_own_id(spark, scratch):
    zones = Zones.under(scratch)
    for _ in range(2):
        daily.backfill_range(spark, responses(spark, FIRST), "2023-01-01", "2023-01-02", zones)
    rows = spark.read.parquet(zones.run_log).collect()
    assert sorted((str(r.ds), r.attempt) for r in rows) == [("2023-01-01", 1), ("2023-01-01", 2), ("2023-01-02", 1), ("2023-01-02", 2)]
    assert len({r.run_id for r in rows}) == 4


def test_a_one_day_run_reads_only_its_own_partition(spark, scratch):
    files = spark.createDataFrame([("raw/sales/2023-01-01/a.json", dt.date(2023, 1, 1), json.dumps([rec("a", 1)]))], "file_path string, ds date, content string")
    plan = raw_to_staging(spark, files, Zones.under(scratch)).records._jdf.queryExecution().executedPlan().toString()
    assert "2023-01-01" in plan.split("PartitionFilters:")[1].split("]")[0] or "19358" in plan.split("PartitionFilters:")[1].split("]")[0]
