"""Personal data in documents, and terms that would give it away.

Addresses and numbers are found by their form. They are the protected entities; a word can betray one
of them too, if the corpus shows that it hardly occurs without it. How much a word discloses is
measured as the share of an entity's information content that their mutual information covers, from
counts over all different texts. Words above the threshold are taken out of the documents with that entity.

Everything is a Spark SQL expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslake.llm.storage import Scratch, folded, unfolded

KINDS = ("email", "ip", "card", "phone", "term")
#: Share of an entity's information content that a word may disclose.
DISCLOSURE = 0.8
#: Different texts in which a word must stand with an entity for their counts to mean anything.
SUPPORT = 3
#: Spans put together before they join those of the whole text.
RUN = 256
SPAN = "struct<start: int, kind: int, stop: int, value: string>"
TERM = r"[\p{L}\p{N}]{2,}"
# Possessive groups match the same text and need no memory for each repetition. A match starts only where a run of
# its characters does, or where the last match ended, so a long run is not searched again from each of its characters.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
DIGITS = "regexp_replace(x.value, '[^0-9]', '')"
#: From the last digit on, every second one is doubled and its own digits are added.
LUHN = (
    f"aggregate(sequence(1, length({DIGITS})), 0, (s, i) -> s + transform(array(int(substring(reverse({DIGITS}), i, 1)) * (2 - i % 2)), "
    "d -> if(d > 9, d - 9, d))[0]) % 10 = 0"
)
VALID = {
    "email": "true",
    "ip": "forall(split(x.value, '[.]'), p -> length(ltrim('0', p)) < 4 and int(right(concat('000', ltrim('0', p)), 3)) <= 255)",
    "card": f"length({DIGITS}) between 12 and 19 and {LUHN}",
    "phone": f"length({DIGITS}) between 9 and 15",
}


def matches(text: str, pattern: str, kind: int) -> str:
    """SQL for the spans of all matches of a pattern (an SQL string) with their places in characters.

    Spans are put together in runs and then moved to the place of their run, since every span added to an
    array copies it.
    """
    found, gaps = f"regexp_extract_all({text}, {pattern}, 0)", f"split({text}, {pattern}, -1)"
    stop = "s.at + length(m.gaps[i]) + length(m.found[i])"
    span = f"named_struct('start', s.at + length(m.gaps[i]), 'kind', {kind}, 'stop', {stop}, 'value', m.found[i])"
    run = (
        f"aggregate(sequence(r * {RUN}, least(size(m.found), (r + 1) * {RUN}) - 1), named_struct('at', 0, 'spans', cast(array() as array<{SPAN}>)), "
        f"(s, i) -> named_struct('at', {stop}, 'spans', concat(s.spans, array({span}))))"
    )
    moved = "transform(r.spans, x -> named_struct('start', s.at + x.start, 'kind', x.kind, 'stop', s.at + x.stop, 'value', x.value))"
    placed = (
        f"aggregate(transform(sequence(0, (size(m.found) - 1) div {RUN}), r -> {run}), named_struct('at', 0, 'runs', cast(array() as array<array<{SPAN}>>)), "
        f"(s, r) -> named_struct('at', s.at + r.at, 'runs', concat(s.runs, array({moved}))), s -> flatten(s.runs))"
    )
    located = f"transform(array(named_struct('found', {found}, 'gaps', {gaps})), m -> {placed})[0]"
    return f"if({text} rlike {pattern}, {located}, cast(array() as array<{SPAN}>))"


def by_form(text: str = "text") -> Column:
    """Array of spans of personal data in a text column, by start and kind."""
    kinds = [f"filter({matches(text, repr_sql(p), i)}, x -> {VALID[k]})" for i, (k, p) in enumerate(PATTERNS.items())]
    return F.expr(f"array_sort(concat({', '.join(kinds)}))")


def repr_sql(pattern: str) -> str:
    return f"r'{pattern}'"


def telling_terms(found: DataFrame, docs: DataFrame, scratch: Scratch) -> DataFrame:
    """Pairs of an entity and a term that discloses it: value, term.

    All counts are of different texts, so copies of a document don't pass for a pattern.
    """
    own = F.xxhash64("text").alias("own_text")
    places = found.select(own, F.explode("spans.value").alias("value")).distinct()
    often = places.groupBy("value").agg(F.count("*").alias("n_value")).where(f"n_value >= {SUPPORT}")
    often = scratch.save(places.join(often, "value"), "entities")
    terms = F.explode(F.array_distinct(F.expr(f"regexp_extract_all(lower(text), r'{TERM}', 0)"))).alias("term")
    together = found.select(own, "text").dropDuplicates(["own_text"]).join(often, "own_text").select("value", "n_value", terms)
    together = scratch.save(together.groupBy("value", "n_value", "term").agg(F.count("*").alias("n_both")).where(f"n_both >= {SUPPORT}"), "together")
    n_docs = docs.select(own).distinct().count()
    alone = docs.select(own, "text").dropDuplicates(["own_text"]).select(terms).groupBy("term").agg(F.count("*").alias("n_term"))
    known = together.join(alone, "term")
    disclosed = 1 - F.log(F.col("n_term") / F.col("n_both")) / F.log((F.lit(n_docs) + 1) / F.col("n_value"))
    return known.where(disclosed >= DISCLOSURE).select("value", "term")


def personal_data(docs: DataFrame) -> DataFrame:
    """Where personal data stands in every document: doc_id, text and ``spans``, an array of (start, kind, stop, value).

    Places count characters, the end exclusive. ``kind`` is a position in ``KINDS``. Null and empty texts have no
    spans. Terms are looked up by doc_id, so rows without an id get only what is found by form, and rows that
    share an id share their terms. Every row gives a row; other columns are ignored.
    """
    return _with_spans(folded(docs)).select("doc_id", "text", "spans")


def _with_spans(docs: DataFrame) -> DataFrame:
    """``docs``, whose other columns are folded into one, with the spans of personal data."""
    scratch = Scratch(docs.sparkSession, "privacy")
    texts = docs.select(F.col("doc_id"), F.col("text"))
    formed = texts.withColumn("spans", by_form())
    found = scratch.save(formed.where("size(spans) > 0"), "by-form")
    telling = telling_terms(found, texts, scratch)
    named = found.select("doc_id", F.explode("spans.value").alias("value")).distinct().join(telling, "value")
    named = scratch.save(named.groupBy("doc_id").agg(F.array_sort(F.collect_set("term")).alias("terms")), "terms")
    placed = found.join(named, "doc_id", "left")
    pattern = r"concat(r'(?iu)(?<![\p{L}\p{N}])(?:', array_join(terms, '|'), r')(?![\p{L}\p{N}])')"
    words = f"if(terms is null, cast(array() as array<{SPAN}>), {matches('text', pattern, KINDS.index('term'))})"
    free = f"filter({words}, w -> not exists(spans, x -> x.start < w.stop and w.start < x.stop))"
    placed = placed.select(F.col("doc_id").alias("found_id"), F.xxhash64("text").alias("found_text"), F.expr(f"array_sort(concat(spans, {free}))").alias("spans"))
    placed = placed.groupBy("found_id", "found_text").agg(F.first("spans").alias("spans"))
    same = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("own_text") == F.col("found_text"))
    joined = docs.withColumn("own_text", F.xxhash64("text")).join(placed, same, "left")
    return joined.drop("found_id", "found_text", "own_text").withColumn("spans", F.coalesce("spans", F.expr(f"cast(array() as array<{SPAN}>)")))


def listed(spans: str) -> Column:
    """kind:start:end of every span, joined by commas."""
    names = ", ".join(f"'{k}'" for k in KINDS)
    return F.expr(f"array_join(transform({spans}, x -> concat_ws(':', array({names})[x.kind], x.start, x.stop)), ',')")


def without_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with personal data replaced by its kind in brackets, and telling terms by [TERM].

    Every row and column stays; n_chars follows the text where the table has it. Spans that overlap become one.
    """
    names = ", ".join(f"'[{k.upper()}]'" for k in KINDS)
    step = f"if(x.start < s.at, named_struct('at', greatest(s.at, x.stop), 'out', s.out), named_struct('at', x.stop, 'out', concat(s.out, substring(text, s.at + 1, x.start - s.at), array({names})[x.kind])))"
    clean = F.expr(f"if(size(spans) = 0, text, aggregate(spans, named_struct('at', 0, 'out', ''), (s, x) -> {step}, s -> concat(s.out, substring(text, s.at + 1))))")
    return unfolded(_with_spans(folded(docs)), docs, clean)
