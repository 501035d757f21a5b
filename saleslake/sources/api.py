"""The paginated sales API as a DataFrame of page responses.

A response table has one row per request: ``(ds, page, status, body, fetched_at)``. It comes either
from a live API (:func:`fetch_pages`, executed on executors by ``mapInArrow``) or from a stored log of
earlier responses. Retries and re-fetches are resolved to the latest response per (ds, page); a page
is good when that response has status 200 and a body that is exactly one JSON array.

Fetching writes nothing by itself: callers persist the response table once (a written table), since
every action on a live fetch would call the API again.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.functions.conform import with_conformance
from saleslake.functions import jsonparse
from saleslake.functions.jsonparse import array_elements, is_json_array, variant_type, with_json_value
from saleslake.sources.tables import shuffle_partitions, spread

RESPONSE_SCHEMA = "ds DATE, page INT, status INT, body STRING, fetched_at TIMESTAMP"

#: Answers of the API that a task holds in memory.
ANSWERS_AT_A_TIME = 16

Fetch = Callable[..., tuple[int | None, str | None]]


def request_table(days: DataFrame, pages: int) -> DataFrame:
    """One row per (ds, page) to request: pages 1..``pages`` of every day in ``days`` (column ds)."""
    return days.select("ds", F.explode(F.sequence(F.lit(1), F.lit(pages))).alias("page"))


def http_fetcher(base_url: str, token: str, timeout: float = 30.0) -> Fetch:
    """A fetch function for the sales API: GET ``base_url`` with ``date`` and ``page`` parameters and
    the token as a bare Authorization header. An HTTP error is returned as its status and text; a
    connection error as status None. The token stays inside the closure, never in a column."""
    if not token:
        raise ValueError("an API token is required")

    def fetch(ds: _dt.date, page: int) -> tuple[int | None, str | None]:
        import requests

        try:
            r = requests.get(
                base_url, params={"date": ds.isoformat(), "page": page},
                headers={"Authorization": token}, timeout=timeout,
            )
        except requests.RequestException:
            return None, None
        return r.status_code, r.text

    return fetch


def fetch_pages(requests_df: DataFrame, fetch: Fetch, parallelism: int | None = None) -> DataFrame:
    """Call ``fetch(ds, page)`` for every row on the executors; returns a response table.

    Further columns of the request table, such as a cursor, are passed to ``fetch`` by name.

    ``parallelism`` caps the number of concurrent requests (tasks); by default the request table's
    partitioning is kept.
    """
    if parallelism:
        requests_df = requests_df.repartition(parallelism)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            # Few answers at a time, so that memory doesn't grow with the number of requests.
            for at in range(0, len(batch), ANSWERS_AT_A_TIME):
                out = {"ds": [], "page": [], "status": [], "body": [], "fetched_at": []}
                for request in batch.slice(at, ANSWERS_AT_A_TIME).to_pylist():
                    status, body = fetch(**request)
                    out["ds"].append(request["ds"])
                    out["page"].append(request["page"])
                    out["status"].append(status)
                    out["body"].append(body)
                    out["fetched_at"].append(_dt.datetime.now(_dt.timezone.utc))
                yield pa.RecordBatch.from_pydict(
                    out,
                    schema=pa.schema(
                        [("ds", pa.date32()), ("page", pa.int32()), ("status", pa.int32()),
                         ("body", pa.string()), ("fetched_at", pa.timestamp("us", tz="UTC"))]
                    ),
                )

    return requests_df.withColumn("page", F.col("page").cast("int")).mapInArrow(run, RESPONSE_SCHEMA)


def limit_pages(responses: DataFrame, max_page: int | None) -> DataFrame:
    """Only pages 1..max_page (all pages when None); the filter reaches the scan."""
    return responses if max_page is None else responses.where(F.col("page") <= F.lit(max_page))


def latest_responses(responses: DataFrame, max_page: int | None = None) -> DataFrame:
    """One row per (ds, page): status, body and fetched_at of the latest response, and ``attempts``,
    the number of distinct fetched_at values (identical stored copies are one attempt).

    The responses are hash-partitioned by (ds, page) once; the aggregation reuses that partitioning,
    so there is a single exchange. Unlike the exchange an aggregation adds by itself, an explicit
    repartition is not merged into a few large partitions by adaptive execution, so the body parsing
    that follows keeps one task per partition even when the bodies are few bytes but costly to parse.
    """
    r = limit_pages(responses, max_page)
    return (
        r.repartition(shuffle_partitions(r.sparkSession), "ds", "page")
        .groupBy("ds", "page")
        .agg(
            F.max_by(F.struct("status", "body", "fetched_at"), "fetched_at").alias("latest"),
            F.count_distinct("fetched_at").alias("attempts"),
        )
        .select("ds", "page", "latest.status", "latest.body", "latest.fetched_at", "attempts")
    )


def judge_pages(latest: DataFrame) -> DataFrame:
    """``latest`` plus good, reason and value (the parsed body). ``reason`` is null for a good page,
    else 'no_response', 'http_error', 'invalid_json' or 'not_array'. A body that can't be parsed for its size
    may be a good page, so the run fails and names the page."""
    j = with_json_value(latest, "body", "value")
    page = F.concat_ws(" ", F.lit("too large to parse: page"), F.col("page").cast("string"), F.lit("of"), F.col("ds").cast("string"))
    reason = (
        F.when(F.col("status").isNull(), F.lit("no_response"))
        .when(F.col("status") != 200, F.lit("http_error"))
        .when(F.col("value").isNull() & (F.octet_length("body") > jsonparse.PARSED_BYTES), F.raise_error(page))
        .when(F.col("value").isNull(), F.lit("invalid_json"))
        .when(~is_json_array(F.col("value")), F.lit("not_array"))
    )
    return j.withColumn("reason", reason).withColumn("good", F.col("reason").isNull())


def resolved_pages(responses: DataFrame, max_page: int | None = None) -> DataFrame:
    """Latest response per page with its verdict: ds, page, status, fetched_at, attempts, good,
    reason, records (array length when good) and value (the parsed body)."""
    j = judge_pages(latest_responses(responses, max_page))
    return j.select(
        "ds", "page", "status", "fetched_at", "attempts", "good", "reason",
        F.when(F.col("good"), F.size(array_elements(F.col("value"))).cast("bigint")).alias("records"),
        "value",
    )


def page_verdicts(responses: DataFrame, max_page: int | None = None) -> DataFrame:
    """What :func:`resolved_pages` returns but for the parsed bodies, which stay where they are read.

    Every response is judged before the latest one of its page is chosen, so only verdicts are shuffled.
    That parses a few superseded bodies as well; use it where no record is needed.
    """
    judged = judge_pages(spread(limit_pages(responses, max_page)))
    records = F.when(F.col("good"), F.size(array_elements(F.col("value"))).cast("bigint"))
    verdict = F.struct("status", "fetched_at", "good", "reason", records.alias("records")).alias("verdict")
    latest = judged.select("ds", "page", "fetched_at", verdict).groupBy("ds", "page").agg(
        F.max_by("verdict", "fetched_at").alias("latest"), F.count_distinct("fetched_at").alias("attempts")
    )
    return latest.select("ds", "page", "latest.status", "latest.fetched_at", "attempts", "latest.good", "latest.reason", "latest.records")


def page_failures(resolved: DataFrame) -> DataFrame:
    """Pages whose latest response failed: ds, page, status, reason."""
    return resolved.where(~F.col("good")).select("ds", "page", "status", "reason")


def page_records(resolved: DataFrame, keys: Sequence[str] = ("ds", "page")) -> DataFrame:
    """One row per element of every good page, duplicates kept: ``keys``, pos (0-based), v (VARIANT).

    The body's elements come from the ``variant_explode`` table function in a lateral join, which
    walks the parsed body in place instead of first copying it into an array column. Pages that are
    not good explode a null body and give no row. There is deliberately no filter on ``good``: the
    optimizer would push it below the projection that parses the body and parse every body twice.
    """
    good = resolved.select(
        *keys, F.when(F.col("good"), F.col("value")).alias("body_value")
    ).alias("p")
    elements = resolved.sparkSession.tvf.variant_explode(F.col("p.body_value").outer()).alias("e")
    return good.lateralJoin(elements).select(
        *[F.col("p." + k).alias(k) for k in keys], F.col("e.pos").alias("pos"), F.col("e.value").alias("v")
    )


def judged_records(resolved: DataFrame) -> DataFrame:
    """Records of good pages with their conformance verdict: ds, page, pos, valid, reason, client,
    purchase_date, product, price."""
    return with_conformance(page_records(resolved), "v").select("ds", "page", "pos", "c.*")


def valid_sales(responses: DataFrame, max_page: int | None = None) -> DataFrame:
    """Valid sale records of the current responses: ds, client, purchase_date, product, price.
    Identical records are separate sales."""
    return (
        judged_records(resolved_pages(responses, max_page))
        .where(F.col("valid"))
        .select("ds", "client", "purchase_date", "product", "price")
    )


__all__ = [
    "RESPONSE_SCHEMA", "request_table", "http_fetcher", "fetch_pages", "latest_responses", "judge_pages",
    "resolved_pages", "page_verdicts", "page_failures", "page_records", "judged_records", "valid_sales",
    "variant_type",
]
