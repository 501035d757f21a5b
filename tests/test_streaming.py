"""Streaming jobs on hand-made arrivals: late and out-of-order input, repeats, restarts."""

import datetime as dt
import json
import os
from decimal import Decimal
from saleslake.schemas import RENTAL_SCHEMAS, SALES_PAGES_SCHEMA
from saleslake.streaming import payments, rentals, sales_totals

UTC = dt.timezone.utc


def _run(start):
    q = start()
    q.awaitTermination()
    assert q.exception() is None


def _drop(spark, rows, schema, folder, n):
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"slice={n}"))


def sale(client, price):
    return {"client": client, "purchase_date": "2023-01-01", "product": "p", "price": price}


def test_sales_totals_follow_latest_response(spark, scratch):
    d = dt.date(2023, 1, 1)
    incoming, log, ck = (os.path.join(scratch, x) for x in ("in", "log", "ck"))

    def t(h):
        return dt.datetime(2023, 1, 2, h, tzinfo=UTC)

    def start():
        return sales_totals.start_sales_totals(spark, incoming + "/*", log, ck)

    _drop(spark, [(d, 1, 200, json.dumps([sale("a", 1), sale("b", 2)]), t(1))], SALES_PAGES_SCHEMA, incoming, 0)
    _run(start)
    assert [tuple(r) for r in sales_totals.daily_totals(spark, log).collect()] == [(d, 2, 3)]
    # A newer failing response removes page 1; page 2 arrives; a stale page-2 response comes later.
    _drop(spark, [(d, 1, 500, "error", t(5)), (d, 2, 200, json.dumps([sale("c", 10)]), t(6))], SALES_PAGES_SCHEMA, incoming, 1)
    _run(start)
    _drop(spark, [(d, 2, 200, json.dumps([sale("z", 99)]), t(2))], SALES_PAGES_SCHEMA, incoming, 2)
    _run(start)
    _run(start)
    assert [tuple(r) for r in sales_totals.daily_totals(spark, log).collect()] == [(d, 1, 10)]


def test_payment_upserts_keep_latest_version(spark, scratch):
    incoming, log, ck = (os.path.join(scratch, x) for x in ("in", "log", "ck"))

    def start():
        return payments.start_payment_upserts(spark, incoming + "/*", log, ck)

    def v(pid, amt, day):
        ts = dt.datetime(2023, 1, day, tzinfo=UTC)
        return (pid, 7, 1, 100 + pid, Decimal(amt) if amt else None, dt.datetime(2023, 1, 1, tzinfo=UTC), ts)

    _drop(spark, [v(1, "5.00", 3), v(2, "1.00", 1)], RENTAL_SCHEMAS["payment"], incoming, 0)
    _run(start)
    _drop(spark, [v(1, "4.00", 2), v(2, None, 4)], RENTAL_SCHEMAS["payment"], incoming, 1)
    _run(start)
    _run(start)
    got = {r.payment_id: (r.amount, r.last_update.day) for r in payments.payment_table(spark, log).collect()}
    assert got == {1: (Decimal("5.00"), 3), 2: (None, 4)}


def test_hourly_counts_count_each_rental_once(spark, scratch):
    incoming, log, ck = (os.path.join(scratch, x) for x in ("in", "log", "ck"))

    def start():
        return rentals.start_hourly_counts(spark, incoming + "/*", log, ck)

    def h(d, hh, m=0):
        return dt.datetime(2023, 1, d, hh, m, tzinfo=UTC)

    def r(rid, when):
        return (rid, when, 1, 1, None, 1, when)

    _drop(spark, [r(1, h(1, 10)), r(2, h(1, 10, 30)), r(1, h(1, 10))], RENTAL_SCHEMAS["rental"], incoming, 0)
    _run(start)
    # A repeat of rental 2 and a rental weeks late for an hour already counted.
    _drop(spark, [r(2, h(1, 10, 30)), r(3, h(1, 10, 59)), r(4, h(1, 11))], RENTAL_SCHEMAS["rental"], incoming, 1)
    _run(start)
    got = sorted((x.rental_hour.hour, x.rentals) for x in rentals.hourly_counts(spark, log).collect())
    assert got == [(10, 3), (11, 1)]
