"""Unusual run days and film stock-outs on small made-up histories."""

import datetime as dt

from saleslake.operators.load_checks import unusual_sales_days
from saleslake.operators.stockouts import film_stockouts

FIRST = dt.date(2023, 1, 1)


def _day(i):
    return FIRST + dt.timedelta(days=i)


def test_flags_partial_missing_and_mispriced_days(spark):
    sales = {i: (100 + i % 5, (100 + i % 5) * (50 + i % 3)) for i in range(40)}
    sales[20] = (48, 48 * 51)  # half a load
    sales[25] = (101, 101 * 5100)  # prices in another unit
    sales[30] = (900, 900 * 50)
    del sales[33]
    totals = spark.createDataFrame([(_day(i), n, p) for i, (n, p) in sales.items()], "ds DATE, sales BIGINT, price_total BIGINT")
    run_days = spark.createDataFrame([(_day(0),), (_day(40),)], "ds DATE")
    got = {r.ds: r for r in unusual_sales_days(totals, run_days).collect()}
    assert len(got) == 41
    assert {(d - FIRST).days: r.reason for d, r in got.items() if r.reason} == {
        20: "fewer_sales", 25: "higher_prices", 30: "more_sales", 33: "no_sales", 40: "no_sales"}
    assert got[_day(3)].expected_sales is None and got[_day(31)].expected_sales == 102
    assert unusual_sales_days(totals.limit(0), run_days.limit(0)).count() == 0


def _at(day, hour=0):
    return dt.datetime(2023, 1, day, hour, tzinfo=dt.timezone.utc)


def test_stockouts_of_shared_open_and_overlapping_rentals(spark):
    inventory = spark.createDataFrame([(1, 10, 1), (2, 10, 1), (3, 20, 1), (4, None, 1), (5, 30, 2)], "inventory_id BIGINT, film_id BIGINT, store_id INT")
    rows = [
        (1, 1, _at(1), _at(5)), (2, 2, _at(2), _at(3)), (3, 2, _at(3), _at(4)),  # both out from 2 to 4, rented on at its return
        (3, 2, _at(3), _at(4)),  # a copy of the row before
        (4, 3, _at(1), None), (5, 3, _at(2), _at(2, 6)), (6, 3, _at(2, 3), _at(2, 12)),  # never returned, then two at once
        (7, 4, _at(1), None), (8, 99, _at(1), None),  # no film, no such copy
        (9, 5, _at(3), _at(3)), (10, 5, _at(9), None), (11, 5, _at(20), _at(21)),  # holds nothing; after the end
    ]
    rental = spark.createDataFrame(rows, "rental_id BIGINT, inventory_id BIGINT, rental_date TIMESTAMP, return_date TIMESTAMP")
    got = film_stockouts({"rental": rental, "inventory": inventory}, "2023-01-10 00:00:00+00:00").collect()
    assert sorted(map(tuple, got)) == [(1, 10, 2, 1, 2 * 86400), (1, 20, 1, 1, 36 * 3600), (2, 30, 1, 1, 86400)]
