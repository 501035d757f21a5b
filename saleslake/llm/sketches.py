"""Document fingerprints that tell how much of two versions differs: invertible Bloom lookup sketches.

A text is a set of 64-bit paragraph digests. Its sketch has three groups of cells; each digest is
XORed into one cell of each group. XORing the sketches of two texts cancels what they share. A cell
with a single digest left is known by the check bits inside every digest; taking that digest out of
its other cells uncovers more, until the cells are empty and all differing digests are found. If
that fails, the texts differ too much for the size, and the comparison is repeated with larger
sketches, dealt by digest into parts so that large texts take proportionate work.

Everything is a Spark SQL expression.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A paragraph ends at a line or sentence end, or is cut after so many characters.
PARAGRAPH = r"(?s)[^.!?\n]{1,64}[.!?\n]*|[.!?\n]+"
#: Cells in each of the three groups: of a fingerprint, and of its retries.
WIDTH, RETRIES = 8, (4, 16, 64)
#: Documents in a range of ids, and the most ranges; in very large tables the ranges grow instead.
RANGE_DOCS, MOST_RANGES = 2000, 50_000
#: Ids sampled for each range to find its borders.
SAMPLED_IDS = 20
CHECK = 0xFFFFF
NOTHING = "cast(array() as array<bigint>)"


def digests(text: str) -> str:
    """SQL for the set of paragraph digests: 44 bits of hash, and 20 bits that check them."""
    hashed = f"transform(array_distinct(regexp_extract_all({text}, r'{PARAGRAPH}', 0)), p -> shiftrightunsigned(xxhash64(p), 20))"
    return f"transform({hashed}, h -> shiftleft(h, 20) | (xxhash64(h) & {CHECK}L))"


def slots(width: int) -> str:
    """SQL for the cells of a sketch: which bits of a digest choose within the group, and their value for the cell."""
    return "array(" + ", ".join(f"named_struct('s', {shift}, 'p', {p}L)" for shift in (20, 32, 44) for p in range(width)) + ")"


def sketch(of: str, width: int) -> str:
    """SQL for the cells of a set of digests."""
    return f"transform({slots(width)}, q -> aggregate({of}, 0L, (x, d) -> if((shiftrightunsigned(d, q.s) & {width - 1}L) = q.p, x ^ d, x)))"


def peeled(cells: str, width: int, most: str) -> str:
    """SQL for the digests in subtracted cells, found in at most ``most`` rounds; null if some can't be taken out.

    Each round takes every digest that stands alone in a cell out of its other cells.
    """
    none = f"array_repeat(0L, {3 * width})"
    single = f"array_distinct(filter(s.cells, c -> c != 0 and (xxhash64(shiftrightunsigned(c, 20)) & {CHECK}L) = (c & {CHECK}L)))"
    without = f"zip_with(s.cells, {slots(width)}, (c, q) -> aggregate(found, c, (x, p) -> if((shiftrightunsigned(p, q.s) & {width - 1}L) = q.p, x ^ p, x)))"
    taken = f"transform(array({single}), found -> if(size(found) = 0, s, named_struct('cells', {without}, 'digests', concat(s.digests, found))))[0]"
    return f"aggregate(sequence(1, {most}), named_struct('cells', {cells}, 'digests', {NOTHING}), (s, i) -> if(s.cells = {none}, s, {taken}), s -> if(s.cells = {none}, s.digests, null))"


def difference(a: str, b: str, cells_a: str, cells_b: str) -> str:
    """SQL for the digests that only one of two texts has, given their digests and fingerprints."""
    # Without some empty cells there are more digests than the fingerprints can give back.
    empty = "size(filter(y, c -> c = 0))"
    direct = f"if({empty} = {3 * WIDTH}, {NOTHING}, if({empty} < {WIDTH // 2}, null, {peeled('y', WIDTH, f'{3 * WIDTH}')}))"
    direct = f"transform(array(zip_with({cells_a}, {cells_b}, (c, d) -> c ^ d)), y -> {direct})[0]"
    # Parts of three to six digests, dealt in two steps to keep the work near linear.
    bits = f"int(least(12, greatest(0, floor(log2((size({a}) + size({b}) + 1) / 3)))))"
    retry = f"case when size(v.a) + size(v.b) = 0 then {NOTHING} else coalesce({', '.join(_retry(w) for w in RETRIES)}, concat(array_except(v.a, v.b), array_except(v.b, v.a))) end"
    fine = f"flatten(transform(sequence(0L, t.fine), f -> transform(array({_part('u', 58, 't.fine', 'f')}), v -> {retry})[0]))"
    coarse = f"flatten(transform(sequence(0L, t.coarse), g -> transform(array({_part('t', 52, 't.coarse', 'g')}), u -> {fine})[0]))"
    masks = f"transform(array({bits}), n_bits -> named_struct('a', {a}, 'b', {b}, 'fine', shiftleft(1L, n_bits div 2) - 1, 'coarse', shiftleft(1L, n_bits - n_bits div 2) - 1))"
    larger = f"transform({masks}, t -> {coarse})[0]"
    return f"coalesce({direct}, {larger})"


def _part(of: str, at: int, mask: str, number: str) -> str:
    chosen = f"(shiftrightunsigned(d, {at}) & {mask}) = {number}"
    return f"named_struct('a', filter({of}.a, d -> {chosen}), 'b', filter({of}.b, d -> {chosen}))"


def _retry(width: int) -> str:
    subtracted = f"zip_with({sketch('v.a', width)}, {sketch('v.b', width)}, (x, y) -> x ^ y)"
    return f"if(size(v.a) + size(v.b) > {3 * width}, null, {peeled(subtracted, width, 'size(v.a) + size(v.b)')})"


def differing(a: str, b: str) -> Column:
    """The digests of the paragraphs that only one of two sketched texts has; both are columns of struct<digests, cells>."""
    return F.expr(difference(f"{a}.digests", f"{b}.digests", f"{a}.cells", f"{b}.cells"))


def likeness(a: str, b: str) -> Column:
    """The likeness of two sketched texts: 1 for the same paragraphs, 0 for none in common."""
    total = F.size(f"{a}.digests") + F.size(f"{b}.digests")
    return F.when(total == 0, 1.0).otherwise(1.0 - F.size(differing(a, b)) / total)


def sketched(text: str) -> Column:
    """struct<digests, cells> of a text column."""
    return F.expr(f"transform(array({digests(text)}), x -> named_struct('digests', x, 'cells', {sketch('x', WIDTH)}))[0]")


def shown(of: str) -> Column:
    """The fingerprint as text: its cells in hexadecimal."""
    return F.expr(f"array_join(transform({of}.cells, c -> lower(lpad(hex(c), 16, '0'))), '')")


def with_range(docs: DataFrame) -> DataFrame:
    """Add ``range``: ascending ranges of doc_id with about the same number of documents each, and -1 for those without an id.

    The borders come from a sample of some ids for each range, so gaps between the ids and outlying ones don't matter.
    """
    n = docs.count()
    ranges = min(MOST_RANGES, max(1, n // RANGE_DOCS))
    at = F.col("doc_id").cast("double")  # rounds very large ids, but keeps their order
    sample = docs.select(at.alias("at")).sample(min(1.0, SAMPLED_IDS * ranges / max(1, n)), seed=1)
    borders = sample.agg(F.percentile_approx("at", [i / ranges for i in range(1, ranges)] or [0.5], 4 * max(ranges, 2500))).first()[0]
    splits = [-math.inf, *sorted(set(borders or [0.0])), math.inf]
    dealt = Bucketizer(splits=splits, inputCol="at", outputCol="range").transform(docs.withColumn("at", F.coalesce(at, F.lit(0.0))))
    return dealt.withColumn("range", F.when(F.col("doc_id").isNull(), -1).otherwise(F.col("range")).cast("long")).drop("at")


def with_successor(docs: DataFrame) -> DataFrame:
    """Add ``next``: text and sketch of the next document by doc_id, of the first document for the last.

    ``docs`` has doc_id, text and own (its sketch). They are dealt into ranges of ids, and the first
    document of each range is lent to the range before it, so no task sees more than a range.
    """
    ranged = with_range(docs)
    heads = ranged.groupBy("range").agg(F.min(F.struct("doc_id", F.xxhash64("text").alias("h"))).alias("head"))
    order = heads.select("head", F.expr("coalesce(lag(range) over (order by range), max(range) over ())").alias("before"))
    # At most MOST_RANGES short rows and one more.
    lent = docs.join(F.broadcast(order), F.col("doc_id").eqNullSafe(F.col("head.doc_id")) & (F.xxhash64("text") == F.col("head.h")))
    both = ranged.select("range", F.lit(0).alias("lent"), "doc_id", "text", "own").union(lent.select("before", F.lit(1), "doc_id", "text", "own"))
    following = F.expr("lead(struct(text, own)) over (partition by range order by lent, doc_id, xxhash64(text))")
    return both.withColumn("next", following).where("lent = 0").drop("range", "lent")


def compare_versions(docs: DataFrame) -> DataFrame:
    """Fingerprints of every whole text and of an edited version, and how alike they and the next document are.

    The edited version has its last half replaced by the beginning of the next document. Returns doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next. Null texts count as
    empty; rows without an id come before all others; equal ids follow each other in a fixed order; other
    columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    rows = with_successor(texts.withColumn("own", sketched("text"))).withColumn("n_chars", F.length("text").cast("long"))
    rows = rows.withColumn("edited", F.expr("concat(left(text, int(n_chars - n_chars div 2)), left(next.text, int(n_chars div 2)))"))
    rows = rows.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "own", sketched("edited").alias("other"), F.col("next.own").alias("following"))
    return rows.select(
        "doc_id", "n_chars", "edited_sha256", shown("own").alias("fingerprint"), shown("other").alias("edited_fingerprint"),
        likeness("own", "other").alias("near_edited"), likeness("own", "following").alias("near_next"),
    )
