"""Conformance of a JSON record to the fixed sales schema, JVM-side.

Checks run in a fixed order and the reason names the first failure: 'not_object'; then for client,
purchase_date, product and price in turn 'missing:<field>' (key absent), 'null:<field>' (JSON null),
'type:<field>' (client, purchase_date and product must be JSON strings; price must be a number with no
fractional part, so text and booleans fail) and 'range:price' (a whole number outside signed 64 bits).
A whole-valued float such as 12.0 is price 12. Extra keys are ignored; any text is a purchase_date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslake.functions.jsonparse import variant_type
from saleslake.schemas import SALES_FIELDS

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_FLOAT_TYPES = ("DOUBLE", "FLOAT")
_TWO_TO_63 = 9223372036854775808.0


def _price_check(fv: Column, ft: Column) -> tuple[Column, Column]:
    """(failure, value) for the price VARIANT ``fv`` of kind ``ft``, present and not null."""
    text = F.try_variant_get(fv, "$", "string")
    dbl = F.try_variant_get(fv, "$", "double")
    infinite = F.coalesce(F.abs(dbl) == F.lit(float("inf")), F.lit(False))
    whole = (
        F.when(ft.isin(*_INTEGER_TYPES), F.lit(True))
        .when(ft == "DECIMAL", text.rlike(r"^-?[0-9]+(\.0*)?$"))
        .when(ft.isin(*_FLOAT_TYPES), infinite | F.coalesce((dbl % F.lit(1.0)) == F.lit(0.0), F.lit(False)))
        .otherwise(F.lit(False))
    )
    value = (
        F.when(ft.isin(*_INTEGER_TYPES), F.try_variant_get(fv, "$", "bigint"))
        .when(ft == "DECIMAL", F.regexp_extract(text, r"^(-?[0-9]+)", 1).try_cast("bigint"))
        .when(
            ft.isin(*_FLOAT_TYPES) & ~infinite & (dbl >= F.lit(-_TWO_TO_63)) & (dbl < F.lit(_TWO_TO_63)),
            dbl.cast("bigint"),
        )
    )
    failure = F.when(~whole, F.lit("type:price")).when(value.isNull(), F.lit("range:price"))
    return failure, value


def _verdict(kind: Column, fields: dict[str, tuple[Column, Column]]) -> Column:
    """Struct (valid, reason, client, purchase_date, product, price) from the record's kind and each
    field's (VARIANT, kind)."""
    reason = F.when(F.coalesce(kind, F.lit("VOID")) != "OBJECT", F.lit("not_object"))
    values = {}
    for name in SALES_FIELDS:
        fv, ft = fields[name]
        if name == "price":
            failure, value = _price_check(fv, ft)
        else:
            value = F.try_variant_get(fv, "$", "string")
            failure = F.when(ft != "STRING", F.lit("type:" + name))
        check = (
            F.when(fv.isNull(), F.lit("missing:" + name))
            .when(ft == "VOID", F.lit("null:" + name))
            .otherwise(failure)
        )
        reason = F.coalesce(reason, check)
        values[name] = value
    valid = reason.isNull()
    return F.struct(
        valid.alias("valid"),
        reason.alias("reason"),
        *[F.when(valid, values[n]).alias(n) for n in SALES_FIELDS],
    )


def conform_record(v: Column) -> Column:
    """The verdict struct of a record VARIANT, as one expression."""
    fields = {}
    for name in SALES_FIELDS:
        fv = F.try_variant_get(v, "$." + name, "variant")
        # An expression is computed at every mention, so the kind mentions the field only once. Objects and
        # arrays keep their contents in it; no field may be either.
        fields[name] = (fv, F.substring_index(F.schema_of_variant(fv), "(", 1))
    return _verdict(variant_type(v), fields)


def with_conformance(df: DataFrame, v: str, out: str = "c") -> DataFrame:
    """``df`` plus struct column ``out`` = (valid, reason, client, purchase_date, product, price) of
    the record VARIANT in column ``v``. Field values and kinds are extracted once, in their own
    projection, before the checks read them."""
    s = df.withColumns({
        "__kind": variant_type(F.col(v)),
        **{"__v_" + n: F.try_variant_get(F.col(v), "$." + n, "variant") for n in SALES_FIELDS},
    })
    s = s.withColumns({"__t_" + n: variant_type(F.col("__v_" + n)) for n in SALES_FIELDS})
    fields = {n: (F.col("__v_" + n), F.col("__t_" + n)) for n in SALES_FIELDS}
    s = s.withColumn(out, _verdict(F.col("__kind"), fields))
    return s.drop("__kind", *["__v_" + n for n in SALES_FIELDS], *["__t_" + n for n in SALES_FIELDS])
