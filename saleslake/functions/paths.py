"""Lake layout as column expressions: zero-padded date partitions, zone paths and staged file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default zone roots of the sales source: raw JSON, staged Avro, and the versioned published lake.
RAW_ROOT = "raw/sales"
STG_ROOT = "stg/sales"
LAKE_ROOT = "src1/sales/v1"


def date_partition_columns(ds: Column) -> dict[str, Column]:
    """Zero-padded year, month and day text of a run date."""
    return {
        "year": F.date_format(ds, "yyyy"),
        "month": F.date_format(ds, "MM"),
        "day": F.date_format(ds, "dd"),
    }


def zone_paths(ds: Column, raw_root: str = RAW_ROOT, stg_root: str = STG_ROOT, lake_root: str = LAKE_ROOT) -> dict[str, Column]:
    """Logical raw, staged and published file paths of a run date."""
    d = F.date_format(ds, "yyyy-MM-dd")
    p = date_partition_columns(ds)
    return {
        "raw_path": F.concat(F.lit(raw_root + "/"), d, F.lit("/sales_"), d, F.lit(".json")),
        "stg_path": F.concat(F.lit(stg_root + "/"), d, F.lit("/sales_"), d, F.lit(".avro")),
        "lake_path": F.concat(
            F.lit(lake_root + "/year="), p["year"], F.lit("/month="), p["month"], F.lit("/day="), p["day"],
            F.lit("/sales_"), d, F.lit(".avro"),
        ),
    }


def base_name(path: Column) -> Column:
    """Text after the last '/'."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def staged_file_name(path: Column) -> Column:
    """The staged Avro name of a raw file: its base name with every '.json' replaced by '.avro'."""
    return F.replace(base_name(path), F.lit(".json"), F.lit(".avro"))


def partition_dir(year: Column, month: Column, day: Column) -> Column:
    return F.concat(F.lit("year="), year, F.lit("/month="), month, F.lit("/day="), day)
