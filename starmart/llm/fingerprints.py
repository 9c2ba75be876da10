"""Document fingerprints from closed syncmers.

A closed syncmer is a stretch of characters whose smallest inner substring, by hash,
lies at one of its two edges.  Whether a stretch is chosen depends on nothing around
it, so the same passage yields the same anchors wherever it stands.  A fingerprint
holds the smallest anchors of a text; two of them estimate the share of anchors that
their texts have in common.  Everything here is column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Characters of an anchor and of its inner substrings, and anchors in a fingerprint.
ANCHOR, INNER, KEPT = 12, 6, 64


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def anchors(text: Column) -> Column:
    """The closed syncmers of ``text`` in order: an array of structs of position (from 0) and anchor (a hash)."""
    inner = F.transform(F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{INNER}}}))"), F.lit(1)), lambda s: F.xxhash64(s))
    last = ANCHOR - INNER

    def chosen(hashes: Column) -> Column:
        # Past the end of the array an element is null, and so is the comparison.
        at = lambda i, k: F.get(hashes, i + k)
        lowest = lambda i: F.least(*[at(i, k) for k in range(1, last)])
        edge = lambda h, i: at(i, last).isNotNull() & (F.least(h, at(i, last)) <= lowest(i))
        marked = F.transform(hashes, lambda h, i: F.when(edge(h, i), F.struct(
            i.alias("position"), F.shiftrightunsigned(F.xxhash64(h, at(i, last)), 32).alias("anchor"))))
        return F.filter(marked, lambda m: m.isNotNull())

    return _bind(inner, chosen)


def sketch(text: Column) -> Column:
    """The smallest anchors of ``text``; a text without any counts as one anchor itself."""
    smallest = lambda found: F.slice(F.array_sort(F.array_distinct(found["anchor"])), 1, KEPT)
    whole = F.array(F.shiftrightunsigned(F.xxhash64(text), 32))
    return _bind(anchors(text), lambda found: F.when(F.size(found) > 0, smallest(found)).otherwise(whole))


def likeness(a: Column, b: Column) -> Column:
    """The estimated share (0 to 1) of anchors that the texts of two sketches have in common."""
    low = F.slice(F.array_sort(F.array_union(a, b)), 1, KEPT)
    return _bind(low, lambda both: F.size(F.array_intersect(both, F.array_intersect(a, b))) / F.size(both))


def printed(found: Column) -> Column:
    """A sketch as a string: eight hex digits for each anchor."""
    return F.array_join(F.transform(found, lambda x: F.lower(F.lpad(F.hex(x), 8, "0"))), "")


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add next_<column>: the value in the row with the next smaller doc_id, and for the last row in the first one.

    Rows of equal id follow each other by descending ``columns``; null ids come last.
    Ranges of ids are windows of their own, and each also gets the first row of the
    range after it, so no task sees all rows.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)] or [0.5], 10_000)).first()[0]
    bounds = F.array(*[F.lit(c) for c in sorted(set(cuts or []))]).cast("array<bigint>")
    ranged = docs.withColumn("_range", F.size(F.filter(bounds, lambda b: F.coalesce(b < F.col("doc_id"), F.lit(False)))))
    heads = sorted(ranged.groupBy("_range").agg(F.max("doc_id")).collect())
    if not heads:
        return docs.select("*", *[F.col(c).alias(f"next_{c}") for c in columns])
    before = {heads[i][0]: heads[(i + 1) % len(heads)][0] for i in range(len(heads))}
    ids = [h[1] for h in heads]
    is_head = F.col("doc_id").isin([i for i in ids if i is not None]) | (F.col("doc_id").isNull() & F.lit(None in ids))
    first = ranged.where(is_head).groupBy("_range", "doc_id").agg(F.max(F.struct(*columns)).alias("_first"))
    to = F.create_map(*[F.lit(x) for pair in before.items() for x in pair])
    extra = first.select(to[F.col("_range")].alias("_range"), "_first.*", F.lit(True).alias("_extra"))
    rows = ranged.withColumn("_extra", F.lit(False)).unionByName(extra, allowMissingColumns=True)
    order = Window.partitionBy("_range").orderBy("_extra", F.desc("doc_id"), *[F.desc(c) for c in columns])
    return rows.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns]).where("not _extra").drop("_range", "_extra")


def compare_edited(docs: DataFrame) -> DataFrame:
    """Fingerprint every text of ``docs`` (doc_id, text) and a copy whose second half comes from the next document.

    The copy's last floor(n / 2) characters are replaced by as many from the start of
    the document with the next smaller id.  A null text is empty.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next(texts.withColumn("sketch", sketch(F.col("text"))), ["text", "sketch"])
    n = F.char_length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), n - half), F.substring(F.col("next_text"), F.lit(1), half))
    done = pairs.select("doc_id", n.cast("long").alias("n_chars"), "sketch", "next_sketch", edited.alias("edited"))
    done = done.withColumn("edited_sketch", sketch(F.col("edited")))
    return done.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        printed(F.col("sketch")).alias("fingerprint"), printed(F.col("edited_sketch")).alias("edited_fingerprint"),
        likeness(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        likeness(F.col("sketch"), F.col("next_sketch")).alias("near_next"))
