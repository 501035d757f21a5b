"""Strict JSON values, raw file layouts and the sales conformance rules on hand-made text."""

import json

import pytest
from pyspark.sql import functions as F

from saleslake.functions.conform import conform_record, with_conformance
from saleslake.functions.jsonparse import parse_single_json, with_json_value, with_layout


def _values(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    return [r[0] for r in with_json_value(df, "t", "v").select(F.to_json("v")).collect()]


def test_single_value_is_strict(spark):
    texts = ['[1,2]', ' [1] \n', '[1,2] x', '[1][2]', '[1,2', '', '1],[2', '[1],[2]', '"s"', '{"a": [1, {"b": 2}]}']
    got = _values(spark, texts)
    assert got == ['[1,2]', '[1]', None, None, None, None, None, None, '"s"', '{"a":[1,{"b":2}]}']


def test_expression_form_agrees(spark):
    df = spark.createDataFrame([("[1] x",), ("[3]",)], "t STRING")
    assert [r[0] for r in df.select(F.to_json(parse_single_json(F.col("t")))).collect()] == [None, "[3]"]


@pytest.mark.parametrize(
    "content,layout,n",
    [
        ('[{"a":1},{"b":2}]', "array", 2),
        ('[\n  {"a": 1},\n  {"b": 2}\n]\n', "array", 2),
        ('{"a":1}\n\n{"b":2}\n', "lines", 2),
        ("[]", "array", 0),
        ("", "empty", 0),
        ("  \n ", "empty", 0),
        ('[{"a":1},{"b"', "unreadable", None),
        ("re-landed by hand", "unreadable", None),
        ('{"a":1}\nnot json\n', "unreadable", None),
    ],
)
def test_layouts(spark, content, layout, n):
    df = spark.createDataFrame([(content,)], "content STRING")
    r = with_layout(df).select("layout", F.size("records").alias("n"), "records").first()
    assert r["layout"] == layout
    if n is None:
        assert r["records"] is None
    else:
        assert r["n"] == n


CASES = [
    ('{"client":"a","purchase_date":"2023-01-01","product":"p","price":5}', None, 5),
    ('{"product":"p","price":12.0,"client":"a","purchase_date":"x","extra":1}', None, 12),
    ('{"client":"\\u00e4","purchase_date":"2023-01-01","product":"p","price":1}', None, 1),
    ('[1]', "not_object", None),
    ('"text"', "not_object", None),
    ('null', "not_object", None),
    ('{"purchase_date":"d","product":"p","price":1}', "missing:client", None),
    ('{"client":null,"purchase_date":"d","product":"p","price":1}', "null:client", None),
    ('{"client":7,"purchase_date":"d","product":"p","price":1}', "type:client", None),
    ('{"client":"a","product":"p","price":1}', "missing:purchase_date", None),
    ('{"client":"a","purchase_date":"d","product":["p"],"price":1}', "type:product", None),
    ('{"client":"a","purchase_date":"d","product":"p"}', "missing:price", None),
    ('{"client":"a","purchase_date":"d","product":"p","price":null}', "null:price", None),
    ('{"client":"a","purchase_date":"d","product":"p","price":"5"}', "type:price", None),
    ('{"client":"a","purchase_date":"d","product":"p","price":true}', "type:price", None),
    ('{"client":"a","purchase_date":"d","product":"p","price":2.5}', "type:price", None),
    ('{"client":"a","purchase_date":"d","product":"p","price":99999999999999999999}', "range:price", None),
    ('{"client":"a","purchase_date":"d","product":"p","price":-9223372036854775808}', None, -9223372036854775808),
    ('{"client":"a","purchase_date":"d","product":"p","price":9223372036854775808}', "range:price", None),
    ('{"client":"a","purchase_date":"d","product":"p","price":1e3}', None, 1000),
    ('{"client":1,"purchase_date":null}', "type:client", None),
]


def test_conformance_reasons(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in CASES], "t STRING")
    out = with_conformance(with_json_value(df, "t", "v"), "v").select("t", "c.*").collect()
    for row, (text, reason, price) in zip(out, CASES):
        assert row["reason"] == reason, text
        assert row["valid"] == (reason is None)
        assert row["price"] == price
        if reason is None:
            assert row["client"] == json.loads(text)["client"]
        else:
            assert row["client"] is None


def test_one_expression_judges_as_the_columns_do(spark):
    values = ["1", "1.0", "1.5", "1e3", "99999999999999999999", "true", "null", '"1"', '{"a": 1.5}', "[1.5]", "[]"]
    records = [json.dumps({"client": "c", "purchase_date": "d", "product": "p"})[:-1] + f', "price": {v}}}' for v in values]
    records += [f'{{"client": {v}, "purchase_date": "d", "product": "p", "price": 1}}' for v in values]
    records += ["{}", "null", "[]", "1", None]
    df = with_conformance(spark.createDataFrame([(r,) for r in records], "t STRING").select(F.try_parse_json("t").alias("v")), "v")
    for r in df.select("c", conform_record(F.col("v")).alias("e")).collect():
        assert r["c"] == r["e"]


def test_repeated_keys_keep_their_last_value(spark):
    # Made-up records for the test.
    texts = ['[{"a":1,"b":"x","a":"2"},{"a":[1]},"t"]', ' {"a":1,"a":null} ', '[{"a":1,"a":2}] x', '[{"a":1,"a":2}', "{'a':1,'a':2}", '{"a":1,"a":NaN}']
    assert _values(spark, texts) == ['[{"a":"2","b":"x"},{"a":[1]},"t"]', '{"a":null}', None, None, None, None]
    content = '{"a":1,"a":2}\n{"a":3}\n'
    laid = with_layout(spark.createDataFrame([(content,)], "content STRING"))
    assert [tuple(r) for r in laid.select("layout", F.to_json(F.to_variant_object("records"))).collect()] == [("lines", '[{"a":2},{"a":3}]')]
