"""Audits of the store and the lake on small made-up rows, against plain Python."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from saleslake.operators.audits import double_rented_copies, store_revenue_by_city
from saleslake.plans.fetch import fetch_to_lake
from saleslake.plans.lake import publish, read_lake
from saleslake.plans.layout import Zones
from saleslake.plans.reconcile import record_differences, repair_lake
from saleslake.sources.api import resolved_pages
from saleslake.sources.tables import read_csv_table, write_csv_table

SALES = "ds DATE, client STRING, purchase_date STRING, product STRING, price BIGINT"


def _sales(spark, rows):
    return spark.createDataFrame([(d, *r) for d, *r in rows], SALES.replace("DATE", "STRING")).withColumn("ds", F.col("ds").cast("date"))


def test_double_rentals_match_brute_force(spark):
    rng, start = random.Random(5), datetime(2023, 1, 1)
    rows = []
    for i in range(400):
        begin = start + timedelta(hours=12 * rng.randrange(60))
        end = None if rng.random() < 0.02 else begin + timedelta(hours=12 * rng.randrange(-1, 8))
        rows.append((i, rng.choice([1, 1, 2, *range(3, 60)]), begin, end))
    rentals = spark.createDataFrame(rows + rows[:40], "rental_id BIGINT, inventory_id BIGINT, rental_date TIMESTAMP, return_date TIMESTAMP")
    by_copy = defaultdict(list)
    for _, copy, begin, end in rows:
        if end is None or end > begin:
            by_copy[copy].append((begin, end or datetime.max))
    want = {}
    for copy, held in by_copy.items():
        at_once = {b: sum(x <= b < y for x, y in held) for b, _ in held}
        if max(at_once.values()) > 1:
            clashing = sum(any(j != i and x < d and c < y for j, (c, d) in enumerate(held)) for i, (x, y) in enumerate(held))
            want[copy] = (max(at_once.values()), clashing, min(b for b, n in at_once.items() if n > 1))
    assert want and {r[0]: tuple(r[1:]) for r in double_rented_copies(rentals).collect()} == want


def test_revenue_by_city_keeps_payments_without_a_link(spark):
    def table(rows, ddl):
        return spark.createDataFrame(rows, ddl)

    t = {
        "payment": spark.sql("""select * from values
            (1L, 1L, 1L, 1L, 5.00, timestamp'2023-01-01', timestamp'2023-01-01'), (1L, 1L, 1L, 1L, 7.00, timestamp'2023-01-01', timestamp'2023-01-02'),
            (2L, 2L, 1L, null, null, timestamp'2023-01-01', timestamp'2023-01-01'), (3L, 9L, 1L, 1L, 1.00, timestamp'2023-01-01', timestamp'2023-01-01'),
            (4L, 3L, 1L, 1L, 2.50, timestamp'2023-01-01', timestamp'2023-01-01')
            as t(payment_id, customer_id, staff_id, rental_id, amount, payment_date, last_update)"""),
        "rental": table([(1, 10), (1, 10)], "rental_id BIGINT, inventory_id BIGINT"),
        "inventory": table([(10, 2)], "inventory_id BIGINT, store_id INT"),
        "store_customer": table([(1, 5), (2, 6), (3, 5)], "customer_id BIGINT, address_id BIGINT"),
        "address": table([(5, 8), (6, None)], "address_id BIGINT, city_id BIGINT"),
        "city": table([(8, "Lviv")], "city_id BIGINT, city STRING"),
    }
    got = {tuple(map(str, r)) for r in store_revenue_by_city(t).collect()}
    assert got == {("2", "8", "Lviv", "2", "2", "9.50"), ("None", "None", "None", "1", "1", "0.00"), ("2", "None", "None", "1", "1", "1.00")}


def test_lake_is_compared_and_repaired_by_day(spark, scratch):
    a, b = ("a", "2023-01-01", "p", 1), ("b", "x", "p", 2)
    staged = _sales(spark, [("2023-01-01", *a)] * 3 + [("2023-01-02", *a), ("2023-01-03", *b)])
    lake = _sales(spark, [("2023-01-01", *a), ("2023-01-02", *a), ("2023-01-03", *a), ("2023-01-04", *b)])
    counts = {str(r[0])[-1]: tuple(r[1:]) for r in record_differences(staged, lake).collect()}
    assert counts == {"1": (3, 1, 2, 0), "2": (1, 1, 0, 0), "3": (1, 1, 1, 1), "4": (0, 1, 0, 1)}
    publish(lake, f"{scratch}/lake")
    repaired = {str(r[0])[-1]: (r[1], r[2], int(r[3])) for r in repair_lake(spark, staged, f"{scratch}/lake").collect()}
    assert repaired == {"1": (True, 3, 3), "2": (False, 1, 1), "3": (True, 1, 2), "4": (False, 1, 2)}
    assert repair_lake(spark, staged, f"{scratch}/lake").where("republished").isEmpty()


def test_every_page_is_fetched_once_and_reaches_the_lake(spark, scratch):
    def connect(token):
        def fetch(ds, page):
            with open(f"{scratch}/requests", "a") as log:
                log.write(f"{ds} {page}\n")
            sale = f'{{"client":"{page}","purchase_date":"{ds}","product":"p","price":{page}}}'
            return (500, None) if page == 3 else (200, f"[{sale},{sale},[{sale}]]")

        return fetch

    requests = spark.sql("select ds, page from (select explode(array(date'2023-01-01', date'2023-01-02')) ds) lateral view explode(array(1, 2, 3)) as page")
    try:
        fetch_to_lake(spark, requests, connect, "", Zones.under(scratch))
        raise AssertionError("a missing token must be refused")
    except ValueError:
        pass
    lake = fetch_to_lake(spark, requests, connect, "made-up token", Zones.under(scratch))
    want = Counter({(d, str(p), d, "p", p): 2 for d in ("2023-01-01", "2023-01-02") for p in (1, 2)})
    assert Counter((str(r[0]), *r[1:]) for r in lake.collect()) == want
    with open(f"{scratch}/requests") as log:
        assert sorted(Counter(log).values()) == [1] * 6
    assert read_lake(spark, Zones.under(scratch).lake).count() == 8


def test_csv_dump_keeps_every_value(spark, scratch):
    ddl = "id BIGINT, text STRING, tags ARRAY<STRING>, at TIMESTAMP, cents DECIMAL(5,2), flag BOOLEAN"
    texts = ["", None, " x ", 'a "b", c', "back\\slash\\", "two\nlines\r\nend\r", "007", '"', "\\N", "\t", "#x", "é"]
    tags = [[], None, [""], ["a,b", 'q"\\', None, "NULL", "{x}"], ["a\nb"]]
    rows = spark.createDataFrame([(i, t, tags[i % 5], datetime(2023, 1, 1, 1, 2, 3, i), None, i % 2 == 0) for i, t in enumerate(texts)], ddl)
    write_csv_table(rows, f"{scratch}/dump")
    assert sorted(map(str, read_csv_table(spark, f"{scratch}/dump", ddl).collect())) == sorted(map(str, rows.collect()))
