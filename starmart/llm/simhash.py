"""Near-duplicate documents by SimHash.

A text's fingerprint has a bit set if more than half of its word shingles' hashes
have it set, so similar texts get fingerprints that differ in few bits.

Candidates come from the pigeonring principle.  Cut two fingerprints that differ in
at most d bits into m segments on a ring: from some segment on, every chain of
consecutive segments differs in at most its share of d, which is the chain's length
times d / m.  With m = 2d + 1 the first two segments of that chain are equal, so
pairs are only looked for among fingerprints that share two neighbouring segments,
and longer chains are tested before the whole distance is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import bounded
from starmart.llm.components import connected_components
from starmart.llm.staging import staged

#: Fingerprints sharing two segments that are compared pair by pair; larger groups are linked through their neighbours.
PAIRED = 50
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of ``text``: A-Z in lower case, words split at ASCII white space, repeats included."""
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, _HASHES_AT_ONCE):
        part = words[start:min(n, start + _HASHES_AT_ONCE) + shingle_words - 1]
        shingles = zip(*(part[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
        hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in map(b" ".join, shingles)], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > n).tobytes())


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id and fingerprint (long) of every whole text; a null text has no words and fingerprint 0."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            found = np.array([fingerprint(t.as_py() or b"", shingle_words) for t in batch["text"]], np.uint64)
            yield pa.record_batch({"doc_id": batch["doc_id"], "fingerprint": pa.array(found.view(np.int64))})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInArrow(
        hashed, "doc_id long, fingerprint long")


def _chain(a: Column, b: Column, start: int, length: int, edges: list[int]) -> Column:
    """Differing bits of two fingerprints in ``length`` segments of the ring from ``start`` on."""
    m = len(edges) - 1
    mask = sum((1 << edges[s % m + 1]) - (1 << edges[s % m]) for s in range(start, start + length))
    return F.bit_count(a.bitwiseXOR(b).bitwiseAND(F.lit(mask - (mask >> 63 << 64))))


def links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that join all of the distinct ``prints`` (fingerprint) within ``max_bits`` of each other.

    Where many fingerprints share two segments, pairs would grow with their square.
    These are linked through the values between them instead: two fingerprints within
    2k bits of each other have a value within k bits of both.  Each such value links
    the fingerprints around it to the smallest of them, which joins the same ones.
    """
    if max_bits % 2 or not 0 < max_bits <= 4:
        raise ValueError("max_bits must be 2 or 4")
    m = 2 * max_bits + 1
    edges = [64 * s // m for s in range(m + 1)]
    keys = []
    for s in range(m):
        two = ((1 << edges[s + 1]) - (1 << edges[s])) | ((1 << edges[(s + 1) % m + 1]) - (1 << edges[(s + 1) % m]))
        keys.append(F.struct(F.lit(s).alias("start"), F.col("fingerprint").bitwiseAND(
            F.lit(two - (two >> 63 << 64))).alias("shared")))
    keyed = prints.select("fingerprint", F.explode(F.array(*keys)).alias("key")).select("fingerprint", "key.*")
    sizes = keyed.groupBy("start", "shared").count().where("count > 1")
    keyed = staged(keyed.join(sizes, ["start", "shared"]), "segments")

    few = keyed.where(F.col("count") <= PAIRED).select("start", "shared", "fingerprint")
    a, b = F.col("a"), F.col("b")
    within = F.lit(False)
    for s in range(m):
        budgets = [_chain(a, b, s, n, edges) <= n * max_bits // m for n in range(3, m + 1)]
        chains = F.col("start") == s
        for budget in budgets:
            chains &= budget
        within |= chains
    pairs = few.withColumnRenamed("fingerprint", "a").join(few.withColumnRenamed("fingerprint", "b"), ["start", "shared"])
    pairs = pairs.where((a < b) & within).select("a", "b")

    many = keyed.where(F.col("count") > PAIRED).select("fingerprint").distinct()
    flips = F.array(*[F.lit((1 << i) - (1 << 64) * (i == 63)) for i in range(64)])
    around = many.withColumn("middle", F.col("fingerprint"))
    for _ in range(max_bits // 2):
        flipped = F.transform(flips, lambda bit: F.col("middle").bitwiseXOR(bit))
        around = around.withColumn("middle", F.explode(F.concat(F.array("middle"), flipped)))
    lowest = around.groupBy("middle").agg(F.min("fingerprint").alias("b"), F.max("fingerprint").alias("top")).where("b < top")
    joined = around.join(lowest, "middle").select(F.col("fingerprint").alias("a"), "b").where("a != b").distinct()
    return pairs.union(joined)


def near_duplicates(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every row of ``docs`` (doc_id, text).

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked, and
    ``component_id`` is the smallest doc_id that links lead to.  Texts without words
    share fingerprint 0.  Equal fingerprints count once, however many documents have
    them.  Null ids never name a component unless all its ids are null.
    """
    hashed = staged(fingerprints(docs, shingle_words), "fingerprints")
    prints = hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    labels = connected_components(links(prints.select("fingerprint"), max_bits)).withColumnRenamed("node", "fingerprint")
    labels = prints.join(labels, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = labels.groupBy("component").agg(F.min("first").alias("component_id"))
    named = labels.join(smallest, "component").select("fingerprint", "component_id")
    return hashed.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
