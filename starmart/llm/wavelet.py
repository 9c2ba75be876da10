"""Token ids of a corpus as shards, each one compressed wavelet matrix.

A shard holds the ids of consecutive documents as bit planes, highest bit first:
after each plane the ids are reordered, zeros before ones, so a token's places
form one range after the last plane.  Sums of ones before every 512 bits give
rank, and with it access to single ids, counts and occurrences without decoding
the shard.  Planes are compressed one by one and opened when first needed.

A table of shards has the columns part, seq (the shard's place in its part; parts
and shards follow ascending doc_id), tokens and shard (the bytes of a file).
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm import tokens
from starmart.llm.batches import bounded
from starmart.llm.staging import staged

#: A shard is closed once it has so many ids; a document is never split.
SHARD_TOKENS = 1 << 20
_MAGIC, _BLOCK = b"WMTX0001", 512
_HEADER = np.dtype([("tokens", "<u8"), ("documents", "<u8"), ("planes", "<u8")])


class Shard:
    """Reads a shard's file from its bytes."""

    def __init__(self, data: bytes):
        if data[:8] != _MAGIC:
            raise ValueError("not a token shard")
        head = np.frombuffer(data, _HEADER, 1, 8)[0]
        self.n, n_docs, self.depth = (int(head[k]) for k in ("tokens", "documents", "planes"))
        at = 8 + _HEADER.itemsize
        sizes = np.frombuffer(data, "<u8", self.depth + 1, at)
        ends = at + 8 * (self.depth + 1) + np.cumsum(sizes, dtype=np.int64)
        self._parts = [data[int(end - size):int(end)] for size, end in zip(sizes, ends, strict=True)]
        index = np.frombuffer(zstandard.decompress(self._parts[0]), "<i8").reshape(3, n_docs)
        #: The documents' ids, whether each is null, and where each document ends.
        self.doc_ids, self.null_ids, self.ends = index[0], index[1].astype(bool), index[2]

    @functools.cache
    def _plane(self, level: int) -> tuple[np.ndarray, np.ndarray, int]:
        """A plane's packed bits, the ones before each block, and its number of zeros."""
        packed = np.frombuffer(zstandard.decompress(self._parts[1 + level]), np.uint8)
        blocks = np.bitwise_count(packed).reshape(-1, _BLOCK // 8).sum(1, dtype=np.int64)
        before = np.concatenate([[0], np.cumsum(blocks)])
        return packed, before, self.n - int(before[-1])

    def _ones(self, level: int, i: int) -> int:
        """Ones among the first ``i`` bits of a plane."""
        packed, before, _ = self._plane(level)
        block, rest = divmod(i, _BLOCK)
        bits = np.unpackbits(packed[block * _BLOCK // 8:][:_BLOCK // 8], count=rest) if rest else ()
        return int(before[block]) + int(np.sum(bits))

    def access(self, i: int) -> int:
        """The id at place ``i``."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        token = 0
        for level in range(self.depth):
            ones, zeros = self._ones(level, i), self._plane(level)[2]
            bit = self._ones(level, i + 1) - ones
            token, i = 2 * token + bit, zeros + ones if bit else i - ones
        return token

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where ``token``'s places before ``end`` lie after the last plane."""
        low, high = 0, end
        if token >> self.depth:
            return 0, 0
        for level in range(self.depth):
            a, b, zeros = self._ones(level, low), self._ones(level, high), self._plane(level)[2]
            bit = token >> (self.depth - 1 - level) & 1
            low, high = (zeros + a, zeros + b) if bit else (low - a, high - b)
        return low, high

    def count(self, token: int, end: int | None = None) -> int:
        """How often ``token`` occurs, or occurs before place ``end``."""
        low, high = self._range(token, self.n if end is None else end)
        return high - low

    def select(self, token: int, k: int) -> int:
        """The place of occurrence ``k`` (from 0) of ``token``."""
        low, high = self._range(token, self.n)
        if not 0 <= k < high - low:
            raise IndexError(k)
        i = low + k
        for level in reversed(range(self.depth)):
            packed, before, zeros = self._plane(level)
            one = i >= zeros
            want = i - zeros if one else i
            sums = before if one else np.arange(len(before)) * _BLOCK - before
            block = int(np.searchsorted(sums, want, "right")) - 1
            bits = np.unpackbits(packed[block * _BLOCK // 8:][:_BLOCK // 8]) == one
            i = block * _BLOCK + int(np.flatnonzero(bits)[want - int(sums[block])])
        return i

    def ids(self) -> np.ndarray:
        """All ids in order."""
        out = np.zeros(self.n, np.uint16 if self.depth <= 16 else np.uint32)
        for level in reversed(range(self.depth)):
            packed, _, zeros = self._plane(level)
            bits = np.unpackbits(packed, count=self.n).view(bool)
            above = np.empty_like(out)
            above[~bits] = out[:zeros]
            above[bits] = out[zeros:] | (1 << (self.depth - 1 - level))
            out = above
        return out.astype(np.uint32)


def write_shard(doc_ids: list[int | None], ends: list[int], ids: np.ndarray) -> bytes:
    """The file of a shard: documents' ids, where each one ends, and all token ids."""
    depth = max(1, int(ids.max()).bit_length()) if len(ids) else 1
    pack = zstandard.ZstdCompressor(level=1).compress
    index = np.array([[i or 0 for i in doc_ids], [i is None for i in doc_ids], ends], "<i8")
    parts, level_ids = [pack(index.tobytes())], ids.astype(np.uint16) if depth <= 16 else ids
    for shift in reversed(range(depth)):
        bits = (level_ids & (1 << shift)).astype(bool)
        packed = np.zeros(-(-max(len(ids), 1) // _BLOCK) * _BLOCK // 8, np.uint8)
        packed[:-(-len(ids) // 8)] = np.packbits(bits)
        parts.append(pack(packed.tobytes()))
        level_ids = np.concatenate([level_ids[~bits], level_ids[bits]])
    head = np.array([(len(ids), len(doc_ids), depth)], _HEADER)
    return b"".join([_MAGIC, head.tobytes(), np.array([len(p) for p in parts], "<u8").tobytes(), *parts])


def write_shards(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Encode ``docs`` (doc_id, text) and write them as a table of shards in ascending doc_id order.

    ``end_id`` follows each document's ids.  A null text is empty; null ids come
    first, and rows that repeat an id are all kept.  Returns the written table.
    """
    definition = tokens.read_tokenizer(tokenizer_path)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = tokens.text_encoder(definition), np.uint32(end_id).tobytes()
        part, seq = TaskContext.get().partitionId(), 0
        doc_ids, ends, held, size = [], [], [], 0

        def shard() -> pa.RecordBatch:
            data = write_shard(doc_ids, ends, np.frombuffer(b"".join(held), "<u4"))
            return pa.record_batch({"part": [part], "seq": [seq], "tokens": [size], "shard": [data]},
                                   pa.schema([("part", pa.int32()), ("seq", pa.int32()), ("tokens", pa.int64()),
                                              ("shard", pa.binary())]))

        for batch in bounded(batches, "text", tokens.LOOKED_UP):
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode(batch["text"]), strict=True):
                held.append(ids + end)
                size += len(held[-1]) // 4
                doc_ids.append(doc_id)
                ends.append(size)
                if size >= SHARD_TOKENS:
                    yield shard()
                    seq, doc_ids, ends, held, size = seq + 1, [], [], [], 0
        if doc_ids:
            yield shard()

    # Ranges are found by reading a sample first, so texts are only encoded after they are dealt out.
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return staged(ordered.mapInArrow(build, "part int, seq int, tokens long, shard binary"), "token-shards")


def read_documents(shards: DataFrame) -> DataFrame:
    """Each document's place, length and checksum, read back from a table of shards.

    ``start`` counts the ids of all documents before it, in every shard.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per part: this table has as many rows as the write had tasks.
    parts = shards.groupBy("part").agg(F.sum("tokens").alias("size")).select(
        "part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("part_start"))
    within = Window.partitionBy("part").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("part", "seq", F.coalesce(F.sum("tokens").over(within), F.lit(0)).alias("shard_start"))
    starts = starts.join(parts, "part").select("part", "seq", (F.col("part_start") + F.col("shard_start")).alias("base"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, seq, data in zip(batch["part"], batch["seq"], batch["shard"], strict=True):
                shard = Shard(data.as_py())
                begins = np.concatenate([[0], shard.ends[:-1]])
                raw = memoryview(shard.ids().astype("<u4").tobytes())
                crc = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(begins, shard.ends, strict=True)]
                n = len(crc)
                yield pa.record_batch({
                    "part": pa.repeat(part, n), "seq": pa.repeat(seq, n),
                    "doc_id": pa.array(shard.doc_ids, mask=shard.null_ids), "at": pa.array(begins, pa.int64()),
                    "n_tokens": pa.array(shard.ends - begins), "ids_crc32": pa.array(crc, pa.int64())})

    found = shards.select("part", "seq", "shard").mapInArrow(
        read, "part int, seq int, doc_id long, at long, n_tokens long, ids_crc32 long")
    return found.join(starts, ["part", "seq"]).select(
        "doc_id", (F.col("base") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")
