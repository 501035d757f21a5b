"""Reading the store's tables from a folder of dumps.

Every table is one dataset named ``<folder>/<table>.parquet``. Reads are lazy and select only the
columns a caller names, so Parquet scans prune columns and take pushed filters.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, columns: Iterable[str] | None = None) -> DataFrame:
    """One table of the folder, narrowed to ``columns`` when given."""
    df = spark.read.parquet(table_path(folder, name))
    if columns is not None:
        df = df.select(*columns)
    return df


def read_with_schema(spark: SparkSession, path: str, ddl: str, fmt: str = "parquet", **options) -> DataFrame:
    """Read a dump with a declared schema instead of inferring one.

    Parquet files are cast column by column to the declared types (the declared schema is the
    contract); text formats take the schema at the reader, so no inference pass runs.
    """
    if fmt == "parquet":
        df = spark.read.options(**options).parquet(path)
        fields = [f.strip().split(" ", 1) for f in _split_ddl(ddl)]
        return df.select(*[F.col(n).cast(t).alias(n) for n, t in fields])
    return spark.read.format(fmt).schema(ddl).options(**options).load(path)


# Dumps write a null as nothing and an empty text as "". The reader gives this mark for the latter, to tell them apart.
_EMPTY = "\u2063saleslake:empty-text\u2063"
_CSV = {
    "header": True, "escape": '"', "multiLine": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS][XXX]",
}


def read_csv_table(spark: SparkSession, path: str, ddl: str | None = None) -> DataFrame:
    """A CSV dump with a header. With ``ddl`` the declared schema is used and no inference runs.

    Doubled quotes inside quoted fields are read as one quote, and quoted fields may hold line breaks, so
    a file is read by one task; large tables should be dumped as several files. Lists of text are written
    as the store's database dumps them: ``{"Trailers","Deleted Scenes"}``.
    """
    reader = spark.read.options(**_CSV)
    if ddl is None:
        return reader.option("inferSchema", True).csv(path)
    declared = spark.createDataFrame([], ddl).schema
    flat = T.StructType([T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.ArrayType) else f.dataType) for f in declared])
    df = reader.option("emptyValue", _EMPTY).schema(flat).csv(path)
    columns = []
    for f in declared:
        c = F.col(f.name)
        if isinstance(f.dataType, T.ArrayType):
            c = _listed(c).cast(f.dataType)
        elif isinstance(f.dataType, T.StringType):
            c = F.when(c == _EMPTY, F.lit("")).otherwise(c)
        columns.append(c.alias(f.name))
    return df.select(*columns)


def _listed(text: Column) -> Column:
    """The elements of a list as a database dumps it: quoted with backslash escapes, or bare."""
    elements = F.regexp_extract_all(F.substr(text, F.lit(2), F.length(text) - 2), F.lit(r'(?s)"(?:[^"\\]|\\.)*+"|[^,]+'), F.lit(0))
    return F.transform(elements, lambda e: F.when(
        F.startswith(e, F.lit('"')), F.regexp_replace(F.substr(e, F.lit(2), F.length(e) - 2), r"(?s)\\(.)", "$1")
    ).when(F.upper(e) != "NULL", e))


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, and at least one partition per core."""
    try:
        n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    except (TypeError, ValueError):
        n = 0
    return max(n, spark.sparkContext.defaultParallelism)


def spread(df: DataFrame) -> DataFrame:
    """Spread CPU-heavy per-row work over every core when a scan arrives in fewer partitions than
    the cluster has cores (a small table stored as one file). Large inputs already split into many
    partitions and are left as they are, with no shuffle. Only for plans without an exchange: asking
    an adaptive plan with exchanges for its partitions would run its shuffles. A stream is left as it
    is: its partitions are only known batch by batch."""
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def rebalance(df: DataFrame, *cols: str) -> DataFrame:
    """Before a write partitioned by ``cols``: one shuffle on those columns, after which adaptive
    execution splits an oversized partition (a hot day) and merges small ones, so each output
    partition gets few, evenly sized files instead of one file per task per partition."""
    return df.hint("rebalance", *cols)


def write_csv_table(df: DataFrame, path: str) -> None:
    """Dump a table as CSV that :func:`read_csv_table` reads back unchanged: outer blanks, quotes, line
    breaks, microseconds, lists, and nulls beside empty text."""
    def dumped(f: T.StructField) -> Column:
        if not isinstance(f.dataType, T.ArrayType):
            return F.col(f.name)
        quoted = F.transform(f.name, lambda e: F.coalesce(F.concat(F.lit('"'), F.regexp_replace(e.cast("string"), r'(["\\])', r"\\$1"), F.lit('"')), F.lit("NULL")))
        return F.concat(F.lit("{"), F.array_join(quoted, ","), F.lit("}")).alias(f.name)

    written = {**_CSV, "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"}
    df.select(*[dumped(f) for f in df.schema]).write.mode("overwrite").options(**written).csv(path)


def _split_ddl(ddl: str) -> list[str]:
    """Split a DDL column list on top-level commas (types such as DECIMAL(4,2) hold commas)."""
    parts, depth, cur = [], 0, []
    for ch in ddl:
        if ch in "(<":
            depth += 1
        elif ch in ")>":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    if cur:
        parts.append("".join(cur))
    return [p.strip() for p in parts if p.strip()]
