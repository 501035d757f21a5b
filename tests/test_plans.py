"""The physical plans have the shape the operators are designed for."""

import pytest

from saleslake import jobs
from saleslake.functions import jsonparse
from saleslake.sources import api
from tests.conftest import data


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_unstocked_is_anti_join(spark):
    assert "LeftAnti" in _plan(jobs.unstocked_films(spark, data("sf0.001")))


def test_top_k_is_take_ordered(spark):
    for q in (jobs.top_rented_actors, jobs.top_revenue_category, jobs.top_actors_in_category, jobs.top_clients_by_spend):
        assert "TakeOrderedAndProject" in _plan(q(spark, data("sf0.001")))


def test_reports_have_no_python_stage(spark):
    for q in (jobs.films_per_category, jobs.category_revenue_ranking, jobs.actor_rental_ranking, jobs.sales_daily_totals):
        p = _plan(q(spark, data("sf0.001")))
        assert "EvalPython" not in p and "MapInPandas" not in p and "MapInArrow" not in p


def test_scans_read_only_needed_columns(spark):
    p = _plan(jobs.top_revenue_category(spark, data("sf0.001")))
    assert "ReadSchema: struct<rental_id:bigint,amount:decimal(5,2)>" in p
    assert "last_update" not in p


def test_top_actors_per_category_limits_before_shuffle(spark):
    p = _plan(jobs.top_actors_per_category(spark, data("sf0.001")))
    assert "WindowGroupLimit" in p


def test_json_is_not_parsed_again_in_a_filter(spark):
    for q in (jobs.json_array_scan, jobs.conform_sales, jobs.sales_daily_totals, jobs.extract_to_raw):
        plan = _plan(q(spark, data("sf0.001")))
        filters = [line for line in plan.splitlines() if line.strip().lstrip("+-: *()0123456789").startswith("Filter")]
        assert not any("parseJson" in f for f in filters), q.__name__


def test_page_parsing_has_one_exchange_before_it(spark):
    plan = _plan(jobs.sales_daily_totals(spark, data("sf0.001")))
    assert plan.count("REPARTITION_BY_NUM") == 1


def test_bodies_are_not_shuffled_to_judge_pages(spark):
    for q in (jobs.latest_page_responses, jobs.page_health_by_day, jobs.api_page_failures):
        plan = q(spark, data("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
        # The tree is printed from the result down: bodies are parsed below the choice of the latest response.
        assert plan.index("parseJson") > plan.rindex("Aggregate"), q.__name__


def test_a_body_too_large_to_parse_is_not_called_bad_json(spark, monkeypatch):
    monkeypatch.setattr(jsonparse, "PARSED_BYTES", 10)
    pages = spark.createDataFrame([("2023-01-02", 3, 200, '[{"a": 1}, {"a": ]', "2023-01-03")], "ds string, page int, status int, body string, fetched_at string")
    for judged in (api.page_failures(api.page_verdicts(pages)), api.resolved_pages(pages).select("good")):
        with pytest.raises(Exception, match="too large to parse: page 3 of 2023-01-02"):
            judged.collect()
