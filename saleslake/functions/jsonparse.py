"""Strict JSON parsing, JVM-side.

``try_parse_json`` accepts a body with text after its first value (``[1] x`` parses as ``[1]``). To
accept only text that is exactly one JSON value, the text is parsed inside an array followed by a
marker element: ``[`` text ``,"<marker>"]``. The result is that array with two elements, the second
being the marker, exactly when the text is one complete value with nothing after it. Text that itself
contains the marker falls back to a one-element wrap, which is exact for everything but a second
top-level value separated by a comma.

A VARIANT can't hold a key twice, so that parser refuses objects with a repeated key. They are valid
JSON, and the last value of the key counts. What it refuses is therefore read once more as text, element
by element, and each object is put together from the last entry of every key.

The DataFrame steps below (``with_json_value``, ``with_layout``) stage each parse in its own
projection. A parsed column is referenced several times afterwards, and Spark does not merge a
projection whose expensive column would then be computed more than once, so each text is parsed once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Texts up to this size always fit in a parsed value. Larger arrays are cut between elements and parsed in pieces.
PARSED_BYTES = 100_000_000
PIECE_ELEMENTS = 1000
_NESTING = 16

_MARK = "⁣saleslake:end-of-text⁣"


# The text readers accept more than JSON unless told not to.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _last_of_each_key(text: Column) -> Column:
    """The VARIANT of a JSON object whose own keys may repeat, else null."""
    entries = F.array(F.map_entries(F.from_json(text, "map<string,variant>", _STRICT)))

    def last(e: Column) -> Column:
        return F.filter(e, lambda x, i: ~F.exists(F.slice(e, i + 2, F.size(e)), lambda y: y["key"] == x["key"]))

    return F.to_variant_object(F.map_from_entries(F.transform(entries, last)[0]))


def _with_repeated_keys(text: Column) -> Column:
    """The VARIANT of an object, or of an array of records, in which keys repeat; null for any other text.

    An element that repeats a key further down becomes a text value, so it costs one record, not the page.
    """
    parts = F.from_json(F.concat(F.lit("["), text, F.lit(',"' + _MARK + '"]')), "array<string>", _STRICT)
    whole = F.when((F.size(parts) == 2) & (parts[1] == F.lit(_MARK)), parts[0])
    records = F.transform(
        F.from_json(whole, "array<string>", _STRICT),
        lambda e: F.coalesce(F.try_parse_json(e), _last_of_each_key(e), F.try_variant_get(F.to_variant_object(F.array(e)), "$[0]", "variant")),
    )
    return F.when(text.rlike(r"^\s*\["), F.to_variant_object(records)).when(text.rlike(r"^\s*\{"), _last_of_each_key(whole))


def _wrapped(text: Column) -> Column:
    return F.try_variant_get(
        F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"' + _MARK + '"]'))), "$", "array<variant>"
    )


def _unwrap(text: Column, wrapped: Column) -> Column:
    """The single value of ``text`` given its marker-wrapped parse, or null."""
    strict_ok = (F.size(wrapped) == 2) & (
        F.try_variant_get(F.try_element_at(wrapped, F.lit(2)), "$", "string") == F.lit(_MARK)
    )
    loose = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$", "array<variant>")
    return (
        F.when(F.instr(text, _MARK) > 0, F.when(F.size(loose) == 1, F.try_element_at(loose, F.lit(1))))
        .when(strict_ok, F.try_element_at(wrapped, F.lit(1)))
        .when(wrapped.isNull(), _with_repeated_keys(text))
    )


def parse_single_json(text: Column) -> Column:
    """The VARIANT value of ``text`` when it is exactly one JSON value (surrounding white space
    allowed), else null. As a single expression; prefer :func:`with_json_value` on hot paths."""
    return _unwrap(text, _wrapped(text))


def with_json_value(df: DataFrame, text: str, out: str) -> DataFrame:
    """``df`` with column ``out``: the VARIANT of column ``text`` when it is exactly one JSON value."""
    tmp = f"__{out}_wrapped"
    return df.withColumn(tmp, _wrapped(F.col(text))).withColumn(out, _unwrap(F.col(text), F.col(tmp))).drop(tmp)


def variant_type(v: Column) -> Column:
    """The JSON kind of a VARIANT: OBJECT, ARRAY, STRING, BOOLEAN, VOID (null) or a numeric SQL type
    (BIGINT, DECIMAL, DOUBLE, ...), without its parameters or fields."""
    schema = F.schema_of_variant(v)
    return F.when(F.startswith(schema, F.lit("OBJECT")), F.lit("OBJECT")).when(
        F.startswith(schema, F.lit("ARRAY")), F.lit("ARRAY")
    ).when(F.startswith(schema, F.lit("DECIMAL")), F.lit("DECIMAL")).otherwise(schema)


def is_json_array(v: Column) -> Column:
    return F.coalesce(variant_type(v) == F.lit("ARRAY"), F.lit(False))


def array_elements(v: Column) -> Column:
    """The elements of a JSON array VARIANT as ARRAY<VARIANT> (null if not an array)."""
    return F.try_variant_get(v, "$", "array<variant>")


def blank(text: Column) -> Column:
    """True when the text holds no non-blank character."""
    return text.rlike(r"^\s*$")


def _piece_pattern() -> str:
    """Matches the next elements of an array, ``PIECE_ELEMENTS`` at most, each with the comma after it.

    The first match has the opening bracket as well and the last one the closing bracket. Brackets inside
    elements are followed down to ``_NESTING`` levels. The pattern is possessive, so one pass over the text
    finds all borders, and nothing is kept for going back.
    """
    string = r'"(?:[^"\\]++|\\.)*+"'
    nested = rf'[\[{{](?:[^\[\]{{}}"]++|{string})*+[\]}}]'
    for _ in range(_NESTING - 1):
        nested = rf'[\[{{](?:[^\[\]{{}}"]++|{string}|{nested})*+[\]}}]'
    end = r"\][ \t\r\n]*+\z"
    element = rf'(?:[^\[\]{{}}",]++|{string}|{nested})*+(?:,|(?={end}))'
    return rf"(?s)(?:\A[ \t\r\n]*+\[)?(?:{element}){{1,{PIECE_ELEMENTS}}}+(?:{end})?"


def in_pieces(df: DataFrame, content: str = "content") -> DataFrame:
    """``df`` with texts above ``PARSED_BYTES`` that are one JSON array cut into several rows, each a smaller array.

    ``piece`` numbers them from 0; every piece but the last has ``PIECE_ELEMENTS`` elements. It is null for
    texts left whole: small ones, other layouts, and arrays whose elements can't be told apart, because
    brackets lie too deep or don't match. Small texts are not searched.
    """
    c = F.col(content)
    found = F.regexp_extract_all(c, F.lit(_piece_pattern()), F.lit(0))
    s = df.withColumn("__found", F.when((F.octet_length(c) > PARSED_BYTES) & c.rlike(r"\A[ \t\r\n]*+\["), found))
    whole = F.aggregate("__found", F.lit(0).cast("long"), lambda n, p: n + F.octet_length(p)) == F.octet_length(c)
    s = s.withColumn("__cut", F.coalesce(whole, F.lit(False)))
    s = s.select(*[x for x in df.columns if x != content], "__cut", F.posexplode(F.when(F.col("__cut"), F.col("__found")).otherwise(F.array(c))).alias("piece", content))
    # A piece that starts without an element, or ends so, stays as it is and is no valid JSON.
    opened = F.when(F.col("piece") == 0, c).when(F.left(F.ltrim(c), F.lit(1)).isin(",", "]"), c).otherwise(F.concat(F.lit("["), c))
    closed = F.when(F.endswith(opened, F.lit(",")), F.concat(F.left(opened, F.length(opened) - 1), F.lit("]"))).otherwise(opened)
    return s.withColumn(content, F.when(F.col("__cut"), closed).otherwise(c)).withColumn("piece", F.when(F.col("__cut"), F.col("piece"))).drop("__cut")


def with_layout(df: DataFrame, content: str = "content") -> DataFrame:
    """``df`` plus ``layout`` and ``records`` (ARRAY<VARIANT>) of each file's text.

    'array': the whole content is one JSON array (one line or pretty-printed); records are its
    elements. 'lines': every non-blank line holds one JSON value; records are those values. 'empty':
    no non-blank character, no records. 'unreadable': anything else, with null records. Lines are
    only split and parsed for files that are neither empty nor one whole array.
    """
    c = F.col(content)
    s = df.withColumns({"__empty": blank(c), "__whole_w": _wrapped(c)})
    s = s.withColumn("__whole", _unwrap(c, F.col("__whole_w"))).drop("__whole_w")
    s = s.withColumn("__array", is_json_array(F.col("__whole")))
    s = s.withColumn(
        "__lines",
        F.when(~F.col("__empty") & ~F.col("__array"), F.filter(F.split(c, "\n"), lambda line: ~blank(line))),
    )
    s = s.withColumn("__lw", F.transform("__lines", _wrapped))
    s = s.withColumn("__lv", F.zip_with("__lines", "__lw", _unwrap))
    s = s.withColumn("__lines_ok", F.coalesce(F.forall("__lv", lambda x: x.isNotNull()), F.lit(False)))
    layout = (
        F.when(F.col("__empty"), F.lit("empty"))
        .when(F.col("__array"), F.lit("array"))
        .when(F.col("__lines_ok"), F.lit("lines"))
        .otherwise(F.lit("unreadable"))
    )
    s = s.withColumn("layout", layout)
    records = (
        F.when(F.col("layout") == "array", array_elements(F.col("__whole")))
        .when(F.col("layout") == "lines", F.col("__lv"))
        .when(F.col("layout") == "empty", F.array().cast("array<variant>"))
    )
    return s.withColumn("records", records).drop("__empty", "__whole", "__array", "__lines", "__lw", "__lv", "__lines_ok")
