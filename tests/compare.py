"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb


def duck(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for p in Path(folder).glob("*.parquet"):
        con.execute(f"CREATE VIEW \"{p.stem}\" AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("num", float(v))
    if isinstance(v, (int,)):
        return ("num", float(v))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    return v


def _round(v, digits=6):
    if isinstance(v, tuple) and v and v[0] == "num":
        x = v[1]
        if x == 0:
            return ("num", 0.0)
        mag = math.floor(math.log10(abs(x)))
        return ("num", round(x, digits - mag))
    if isinstance(v, tuple) and v and v[0] == "list":
        return ("list", tuple(_round(x, digits) for x in v[1]))
    return v


def rows_of(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def diff(spark_rows, duck_rows, digits: int = 9):
    """(missing_in_spark, extra_in_spark) as Counters of normalized rows."""
    a = Counter(tuple(_round(_norm(v), digits) for v in r) for r in spark_rows)
    b = Counter(tuple(_round(_norm(v), digits) for v in r) for r in duck_rows)
    return b - a, a - b
