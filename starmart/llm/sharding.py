"""Shards by weighted rendezvous hashing.

Every record scores each shard by a hash of its key and the shard number, and
goes to the shard with the best score.  A shard's score does not depend on the
other shards, so adding one takes records only into it, and removing one moves
only its own records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A shard is numbered in so many independent parts.
LANES = 128


def shard_of(key: Column, weights: list[float]) -> Column:
    """The shard (0 to ``len(weights) - 1``) of ``key``.

    A shard gets records in proportion to its weight; weight 0 gets none.  Equal
    keys share a shard, and so do all null keys.
    """
    if not any(w > 0 for w in weights):
        raise ValueError("at least one shard needs a positive weight")
    scores = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            # The hash's upper 53 bits as a number strictly between 0 and 1.
            unit = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(2**53))
            scores.append(F.struct((F.lit(-float(weight)) / F.ln(unit)).alias("score"), F.lit(shard).alias("shard")))
    return (F.greatest(*scores) if len(scores) > 1 else scores[0])["shard"]


def assign_shards(docs: DataFrame, weights: list[float], grown_weights: list[float] | None = None) -> DataFrame:
    """Shard, place in the shard, size and checksum of every row of ``docs`` (doc_id, text).

    ``size`` is the text's UTF-8 length plus 8 (a null text counts as empty),
    ``slot`` numbers a shard's rows from 0 without gaps.  With ``grown_weights``,
    ``grown_shard`` says where the row would be among those shards.  Rows that
    repeat an id stay together and get a slot each; other columns are ignored.

    Numbering a whole shard at once would put it into one task, so each shard is
    numbered in ``LANES`` parts, which are then shifted by the sizes of the parts
    before them.
    """
    body = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    place = [
        shard_of(F.col("doc_id"), weights).alias("shard"),
        F.pmod(F.xxhash64(F.lit("lane"), "doc_id"), F.lit(LANES)).cast("int").alias("lane"),
    ]
    grown = shard_of(F.col("doc_id"), grown_weights) if grown_weights else F.lit(None).cast("int")
    rows = docs.select("doc_id", (F.length(body).cast("long") + 8).alias("size"),
                       F.crc32(body).alias("text_crc32"), *place, grown.alias("grown_shard"))
    before = Window.partitionBy("shard").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    offsets = docs.select(*place).groupBy("shard", "lane").count().select(
        "shard", "lane", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("shard", "lane").orderBy("doc_id", "text_crc32", "size")
    # One row per shard and lane, however many documents there are.
    return rows.withColumn("row", F.row_number().over(within)).join(F.broadcast(offsets), ["shard", "lane"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("row") - 1).alias("slot"), "grown_shard")
