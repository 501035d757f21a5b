"""Readers and writers: CSV dumps with a declared schema, the raw zone on disk, Avro round trips."""

import os
from decimal import Decimal

from pyspark.sql import functions as F

from saleslake import jobs
from saleslake.plans.staging import avro_roundtrip
from saleslake.sources.tables import read_csv_table, read_with_schema, table_path, write_csv_table
from tests.conftest import data


def test_csv_with_declared_schema(spark, scratch):
    path = os.path.join(scratch, "film.csv")
    with open(path, "w", encoding="utf-8") as f:
        # Made-up rows for the test: a doubled quote, a quoted comma, a leading zero and an empty field.
        f.write('film_id,title,rental_rate\n')
        f.write('00123,"THE ""BEST"" FILM",4.99\n')
        f.write('7,"COMMA, INSIDE",\n')
        f.write('8,Ünïcode,0.99\n')
    df = read_csv_table(spark, path, "film_id BIGINT, title STRING, rental_rate DECIMAL(4,2)")
    assert [tuple(r) for r in df.orderBy("film_id").collect()] == [
        (7, "COMMA, INSIDE", None), (8, "Ünïcode", Decimal("0.99")), (123, 'THE "BEST" FILM', Decimal("4.99"))]
    inferred = read_csv_table(spark, path)
    assert dict(inferred.dtypes)["rental_rate"] == "double"


def test_film_csv_round_trip(spark, scratch):
    film = jobs.read_table(spark, data("sf0.01"), "film", ["film_id", "title", "rental_rate"])
    write_csv_table(film, os.path.join(scratch, "film"))
    back = read_csv_table(spark, os.path.join(scratch, "film"), "film_id BIGINT, title STRING, rental_rate DECIMAL(4,2)")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, film.collect()))


def test_declared_schema_casts_parquet(spark):
    df = read_with_schema(spark, table_path(data("sf0.01"), "category"), "category_id BIGINT, name STRING")
    assert df.dtypes == [("category_id", "bigint"), ("name", "string")]


def test_avro_round_trip_keeps_text(spark, scratch):
    staged = spark.createDataFrame(
        [("2023-01-01", "Zoë", "not a date", "p", 5), ("2023-01-01", "Zoë", "not a date", "p", 5),
         ("2023-01-02", "中文", "2023-01-02", "q", -9223372036854775808)],
        "ds STRING, client STRING, purchase_date STRING, product STRING, price BIGINT",
    ).withColumn("ds", F.col("ds").cast("date"))
    back = avro_roundtrip(spark, staged, os.path.join(scratch, "avro"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, staged.collect()))
