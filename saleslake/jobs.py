"""One function ``(spark, folder) -> DataFrame`` per named query.

``folder`` holds the store's tables as ``<name>.parquet``. Each function reads only the tables and
columns its query needs and returns a lazy DataFrame (queries that write files run their writes and
return a DataFrame read back from what they wrote).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.config import ensure_checkpoint_dir, work_dir
from saleslake.functions import paths as _paths
from saleslake.operators import approx as A
from saleslake.operators import audits as AU
from saleslake.operators import graph as G
from saleslake.operators import load_checks as LC
from saleslake.operators import models as M
from saleslake.operators import rental as R
from saleslake.operators import reports as Q
from saleslake.operators import sales as S
from saleslake.operators import stockouts as SO
from saleslake.plans import daily as D
from saleslake.plans import extract as X
from saleslake.plans import lake as L
from saleslake.plans import reconcile as RC
from saleslake.plans import runlog as RL
from saleslake.plans import snapshots as SN
from saleslake.plans import staging as ST
from saleslake.plans.layout import Zones
from saleslake.sources import api, rawzone
from saleslake.sources.tables import read_table, read_with_schema, rebalance, table_path
from saleslake.schemas import RENTAL_SCHEMAS

# Columns each store table contributes to the reports; reading only these keeps scans narrow.
_REPORT_COLUMNS = {
    "category": ["category_id", "name"],
    "film": ["film_id", "title"],
    "film_category": ["film_id", "category_id"],
    "actor": ["actor_id", "first_name", "last_name"],
    "film_actor": ["actor_id", "film_id"],
    "inventory": ["inventory_id", "film_id"],
    "rental": ["rental_id", "inventory_id"],
    "payment": ["rental_id", "amount"],
}


def _report_tables(spark: SparkSession, folder: str, names) -> dict[str, DataFrame]:
    return {n: read_table(spark, folder, n, _REPORT_COLUMNS[n]) for n in names}


def _tables(spark: SparkSession, folder: str, names) -> dict[str, DataFrame]:
    return {n: read_table(spark, folder, n) for n in names}


# ---- rental reports -------------------------------------------------------------------------

def films_per_category(spark, folder):
    return Q.films_per_category(_report_tables(spark, folder, ["category", "film_category"]))


def films_per_category_id(spark, folder):
    return Q.films_per_category(_report_tables(spark, folder, ["category", "film_category"]), by_id=True)


def top_rented_actors(spark, folder):
    return Q.actor_rentals(_report_tables(spark, folder, ["actor", "film_actor", "inventory", "rental"]), limit=10)


def actor_rental_ranking(spark, folder):
    return Q.actor_rentals(_report_tables(spark, folder, ["actor", "film_actor", "inventory", "rental"]), limit=None)


def top_revenue_category(spark, folder):
    t = _report_tables(spark, folder, ["category", "film_category", "inventory", "rental", "payment"])
    return Q.category_revenue(t, limit=1)


def category_revenue_ranking(spark, folder):
    t = _report_tables(spark, folder, ["category", "film_category", "inventory", "rental", "payment"])
    return Q.category_revenue(t, limit=None)


def unstocked_films(spark, folder):
    return Q.unstocked_films(_report_tables(spark, folder, ["film", "inventory"]))


def unstocked_titles(spark, folder):
    return Q.unstocked_films(_report_tables(spark, folder, ["film", "inventory"]), distinct=True)


def top_actors_in_category(spark, folder, category: str = "Children"):
    t = _report_tables(spark, folder, ["actor", "film_actor", "film_category", "category"])
    return Q.category_actors(t, category=category)


def top_actors_per_category(spark, folder):
    t = _report_tables(spark, folder, ["actor", "film_actor", "film_category", "category"])
    return Q.top_actors_per_category(t)


def rental_report_suite(spark, folder):
    """All nine reports from one load of the store tables: the report's name and each of its rows
    as JSON text. The ranked reports keep their own order when read one report at a time."""
    t = _report_tables(spark, folder, list(_REPORT_COLUMNS))
    parts = [
        df.select(F.lit(name).alias("report"), F.to_json(F.struct(*df.columns)).alias("row"))
        for name, df in Q.report_suite(t).items()
    ]
    return reduce(DataFrame.unionByName, parts)


# ---- rental analytics -----------------------------------------------------------------------

def payment_latest_version(spark, folder):
    return R.payment_latest_version(_tables(spark, folder, ["payment"]))


def double_rented_copies(spark, folder):
    return AU.double_rented_copies(read_table(spark, folder, "rental", ["rental_id", "inventory_id", "rental_date", "return_date"]))


def film_stockouts(spark, folder, as_of: str = "2024-01-01 00:00:00+00:00"):
    return SO.film_stockouts(_tables(spark, folder, ["inventory", "rental"]), as_of)


def store_revenue_by_city(spark, folder):
    return AU.store_revenue_by_city(_tables(spark, folder, ["payment", "rental", "inventory", "store_customer", "address", "city"]))


def unpaid_rentals(spark, folder):
    return R.unpaid_rentals(_tables(spark, folder, ["rental", "payment"]))


def orphan_payments(spark, folder):
    return R.orphan_payments(_tables(spark, folder, ["rental", "payment"]))


def category_monthly_revenue(spark, folder):
    return R.category_monthly_revenue(_tables(spark, folder, ["category", "film_category", "inventory", "rental", "payment"]))


def category_month_rank(spark, folder):
    return R.category_month_rank(_tables(spark, folder, ["category", "film_category", "inventory", "rental", "payment"]))


def category_revenue_by_store(spark, folder):
    return R.category_revenue_by_store(_tables(spark, folder, ["category", "film_category", "inventory", "rental", "payment"]))


def film_revenue_ranking(spark, folder):
    return R.film_revenue_ranking(_tables(spark, folder, ["film", "inventory", "rental", "payment"]))


def customer_spend_summary(spark, folder):
    return R.customer_spend_summary(_tables(spark, folder, ["rental", "payment"]))


def inventory_utilization(spark, folder):
    return R.inventory_utilization(_tables(spark, folder, ["inventory", "rental"]))


def store_stock_summary(spark, folder):
    return R.store_stock_summary(_tables(spark, folder, ["inventory"]))


def rental_daily_rolling(spark, folder):
    return R.rental_daily_rolling(_tables(spark, folder, ["rental"]))


def copies_out_per_day(spark, folder, first: str = "2023-10-01", last: str = "2023-12-31"):
    return R.copies_out_per_day(_tables(spark, folder, ["rental"]), first, last)


def return_time_by_category(spark, folder):
    return R.return_time_by_category(_tables(spark, folder, ["rental", "inventory", "film_category", "category"]))


def repeat_film_rentals(spark, folder):
    return R.repeat_film_rentals(_tables(spark, folder, ["rental", "inventory"]))


def overdue_rentals(spark, folder, as_of: str = "2024-01-01 00:00:00"):
    return R.overdue_rentals(_tables(spark, folder, ["rental", "inventory", "film"]), as_of)


def films_in_multiple_categories(spark, folder):
    return R.films_in_multiple_categories(_tables(spark, folder, ["film_category", "category", "film"]))


def duplicate_bridge_rows(spark, folder):
    return R.duplicate_bridge_rows(_tables(spark, folder, ["film_actor", "film_category", "film", "actor", "category"]))


def title_variants(spark, folder):
    return R.title_variants(_tables(spark, folder, ["film"]))


def rental_dump_load(spark, folder):
    """Load the eight dumps with their declared schemas and report rows that break them or their keys."""
    t = {n: read_with_schema(spark, table_path(folder, n), ddl) for n, ddl in RENTAL_SCHEMAS.items()}
    return R.rental_dump_check(t)


# ---- sales analytics ------------------------------------------------------------------------

def _pages(spark, folder):
    return read_table(spark, folder, "sales_pages", ["ds", "page", "status", "body", "fetched_at"])


def _sales(spark, folder):
    return api.valid_sales(_pages(spark, folder))


def sales_daily_totals(spark, folder):
    return S.sales_daily_totals(_sales(spark, folder))


def sales_by_product_day(spark, folder):
    return S.sales_by_product_day(_sales(spark, folder))


def top_clients_by_spend(spark, folder):
    return S.top_clients_by_spend(_sales(spark, folder))


def client_activity_summary(spark, folder):
    return S.client_activity_summary(_sales(spark, folder))


def late_sales(spark, folder):
    return S.late_sales(_sales(spark, folder))


def sales_rejects_by_reason(spark, folder):
    return S.sales_rejects_by_reason(_pages(spark, folder))


def duplicate_sales_records(spark, folder):
    return S.duplicate_sales_records(_sales(spark, folder))


def product_price_stats(spark, folder):
    return S.product_price_stats(_sales(spark, folder))


def latest_page_responses(spark, folder):
    return S.latest_page_responses(api.page_verdicts(_pages(spark, folder)))


def unusual_sales_days(spark, folder):
    return LC.unusual_sales_days(sales_daily_totals(spark, folder), read_table(spark, folder, "sales_pages", ["ds"]))


def page_health_by_day(spark, folder):
    return S.page_health_by_day(api.page_verdicts(_pages(spark, folder)))


def client_spend_by_week(spark, folder):
    return S.client_spend_by_week(_sales(spark, folder))


def sales_field_drift(spark, folder):
    return S.sales_field_drift(api.resolved_pages(_pages(spark, folder)))


def page_refetch_corrections(spark, folder, max_page: int | None = None):
    return S.page_refetch_corrections(_pages(spark, folder), max_page)


def api_page_failures(spark, folder, max_page: int | None = None):
    return api.page_failures(api.page_verdicts(_pages(spark, folder), max_page))


# ---- raw zone ----------------------------------------------------------------------------------

def _raw_files(spark, folder):
    return read_table(spark, folder, "raw_files", ["file_path", "ds", "content"])


def json_array_scan(spark, folder):
    return rawzone.json_array_scan(_raw_files(spark, folder))


def file_row_counts(spark, folder):
    return rawzone.file_row_counts(_raw_files(spark, folder))


def conform_sales(spark, folder, strict: bool = False):
    return rawzone.conform_sales(_raw_files(spark, folder), strict=strict)


def staged_file_name(spark, folder):
    return rawzone.staged_file_names(read_table(spark, folder, "raw_files", ["file_path"]))


def zone_paths(spark, folder, raw_root: str = _paths.RAW_ROOT, stg_root: str = _paths.STG_ROOT,
               lake_root: str = _paths.LAKE_ROOT):
    days = read_table(spark, folder, "raw_files", ["ds"]).distinct()
    cols = {**_paths.date_partition_columns(F.col("ds")), **_paths.zone_paths(F.col("ds"), raw_root, stg_root, lake_root)}
    return days.select("ds", *[c.alias(n) for n, c in cols.items()])


# ---- staging, lake and ingestion jobs ---------------------------------------------------------

def _zones(spark, name: str):
    return Zones.under(work_dir(spark, name))


def _stage_raw_files(spark, folder, name: str):
    zones = _zones(spark, name)
    return zones, ST.raw_to_staging(spark, _raw_files(spark, folder), zones)


def raw_to_staging(spark, folder):
    """Stage every raw file; returns the staged records read back from the Avro staging zone."""
    return _stage_raw_files(spark, folder, "raw_to_staging")[1].records


def avro_roundtrip(spark, folder):
    zones, st = _stage_raw_files(spark, folder, "avro_roundtrip")
    return ST.avro_roundtrip(spark, st.records, zones.work + "/roundtrip")


def lake_publish(spark, folder):
    zones, st = _stage_raw_files(spark, folder, "lake_publish")
    L.publish(st.records, zones.lake)
    return L.partition_summary(L.read_lake(spark, zones.lake))


def lake_snapshots(spark, folder):
    """What each monthly snapshot of the sales changed, per run day."""
    store = SN.SnapshotStore(spark, work_dir(spark, "lake_snapshots"))
    return SN.publish_by_month(store, _pages(spark, folder), api.valid_sales)


def lake_listing(spark, folder):
    zones, st = _stage_raw_files(spark, folder, "lake_listing")
    L.publish(st.records, zones.lake)
    return L.manifest(spark, zones.lake)


def lake_range_read(spark, folder, start: str = "2023-11-01", end: str = "2023-11-30"):
    zones, st = _stage_raw_files(spark, folder, "lake_range_read")
    L.publish(st.records, zones.lake)
    return L.read_lake(spark, zones.lake, start, end).select("ds", "client", "purchase_date", "product", "price")


def lake_daily_reconciliation(spark, folder):
    return RC.record_differences(read_table(spark, folder, "staged_sales"), read_table(spark, folder, "lake_sales"))


def lake_repair(spark, folder):
    """Restore the published lake from its table as Avro partitions, then republish the days that differ from staging."""
    zones = _zones(spark, "lake_repair")
    L.publish(rebalance(read_table(spark, folder, "lake_sales"), "ds"), zones.lake)
    return RC.repair_lake(spark, read_table(spark, folder, "staged_sales"), zones.lake)


def extract_to_raw(spark, folder, max_page: int | None = None):
    """Land every requested day of the response log (all its days) as raw JSON; returns the landed
    records with their page and position."""
    pages = _pages(spark, folder)
    return X.extract_to_raw(spark, pages, pages.select("ds").distinct(), _zones(spark, "extract_to_raw"), max_page).records


def daily_sales_run(spark, folder, ds: str = "2023-11-24", max_page: int | None = None):
    return D.daily_sales_run(spark, _pages(spark, folder), ds, _zones(spark, "daily_sales_run"), max_page)


def backfill_range(spark, folder, start: str = "2023-10-01", end: str = "2023-12-31", max_page: int | None = None):
    return D.backfill_range(spark, _pages(spark, folder), start, end, _zones(spark, "backfill_range"), max_page)


def catch_up_missing_days(spark, folder, start: str = "2023-10-01", end: str = "2023-12-31"):
    runs = read_table(spark, folder, "pipeline_runs")
    return D.catch_up_missing_days(spark, _pages(spark, folder), runs, start, end, _zones(spark, "catch_up_missing_days"))


def rerun_day(spark, folder, ds: str = "2023-11-24", start: str = "2023-10-01", end: str = "2023-12-31"):
    """Publish the range, then rerun one day; returns the whole lake afterwards."""
    zones = _zones(spark, "rerun_day")
    pages = _pages(spark, folder)
    D.backfill_range(spark, pages, start, end, zones)
    return D.rerun_day(spark, pages, ds, zones)


# ---- co-star graph, approximate answers -------------------------------------------------------

def actor_costar_pairs(spark, folder):
    return G.costar_pairs(read_table(spark, folder, "film_actor", ["actor_id", "film_id"]))


def actor_costar_components(spark, folder):
    return G.connected_components(
        read_table(spark, folder, "film_actor", ["actor_id", "film_id"]), read_table(spark, folder, "actor", ["actor_id"])
    )


def actor_separation(spark, folder, source: int = 1):
    return G.separation(read_table(spark, folder, "film_actor", ["actor_id", "film_id"]), source)


def actor_costar_pagerank(spark, folder):
    return G.pagerank(read_table(spark, folder, "film_actor", ["actor_id", "film_id"]))


def approx_distinct_clients_per_day(spark, folder):
    ensure_checkpoint_dir(spark)
    # Written once: both the sketch pass and the exact pass over small days read these two columns.
    pairs = _sales(spark, folder).select("ds", "client").checkpoint()
    est = A.distinct_per_group(pairs, "ds", "client")
    return est.select("ds", F.col("estimate").alias("clients_estimate"))


def approx_film_rental_percentiles(spark, folder):
    return A.film_rental_percentiles(_tables(spark, folder, ["rental", "inventory", "film_category", "category"]))


def heavy_hitter_copies(spark, folder, share: float = 0.01):
    return A.heavy_hitters(read_table(spark, folder, "rental", ["rental_id", "inventory_id"]), share)


def sample_rentals_by_store(spark, folder, fraction: float = 0.01, seed: int = 7):
    return A.stratified_sample(_tables(spark, folder, ["rental", "inventory"]), fraction, seed)


# ---- models -------------------------------------------------------------------------------------

def rental_demand_forecast(spark, folder):
    return M.demand_forecast(_tables(spark, folder, ["rental", "inventory", "film"]))


def customer_segments(spark, folder):
    return M.customer_segments(_tables(spark, folder, ["rental", "payment"]))


def late_return_risk(spark, folder, as_of: str = "2024-01-01 00:00:00"):
    return M.late_return_risk(_tables(spark, folder, ["rental", "inventory", "film"]), as_of)


# ---- run log -----------------------------------------------------------------------------------

def run_log_latest_state(spark, folder):
    return RL.latest_state(read_table(spark, folder, "pipeline_runs"))


def missing_run_days(spark, folder, start: str = "2023-10-01", end: str = "2023-12-31"):
    return RL.missing_days(spark, read_table(spark, folder, "pipeline_runs"), start, end)
