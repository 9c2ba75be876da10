"""Removal of byte passages that an earlier document already has.

This is suffix sorting by prefix doubling, cut off at the length that matters.  A
position's name stands for the bytes that follow it: names of two neighbouring
stretches make the name of a stretch twice as long.  Names are hashes, so positions
needn't be ranked anew at each length; they are sorted and compared across documents
at two lengths only, and positions that are settled at the first are out of the second:

1. At 28 bytes, the smallest of all names in a 50-byte window speaks for it.  Windows
   that follow each other mostly have the same spokesman, so about one position in
   twelve is sent, with a sum over the windows it speaks for.  Where an earlier block
   has the same spokesman and sum, it has all these windows.
2. At 50 bytes, only windows are compared whose spokesman speaks for different windows
   elsewhere: those at the edges of repeated passages.

Documents are packed in ascending doc_id order into blocks, which send each name once.
Repeats within a block are found there.  Names have 64 bits: among a billion different
windows, the chance that any two are taken for equal is about 3 %.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import bounded
from starmart.llm.staging import staged
from starmart.sources.store import new_run_folder

#: Bytes of text in a block, and blocks whose names one task compares for each of its partitions.
BLOCK_BYTES, BLOCKS_PER_BUCKET = 2 << 20, 4
#: Bytes of the shorter names, and positions named at once, few enough for a processor's cache.
_SHORT, _AT_ONCE = 28, 1 << 14
_LETTERS = np.random.default_rng(50).integers(0, 2**64, 256, np.uint64)


def _join(left: np.ndarray, right: np.ndarray, step: int) -> np.ndarray:
    """Names of stretches from the names of their two halves."""
    mixed = left * np.uint64(0x9E3779B97F4A7C15 + 2 * step)
    mixed ^= mixed >> np.uint64(29)
    mixed += right
    mixed *= np.uint64(0xD1342543DE82EF95)
    mixed ^= mixed >> np.uint64(32)
    return mixed


def _names(body: np.ndarray, lengths: tuple[int, ...]) -> list[np.ndarray]:
    """For each of the ascending ``lengths``, the names of all stretches of that many bytes."""
    found, names, size = [], _LETTERS[body], 1
    for length in lengths:
        while 2 * size <= length:
            names, size = _join(names[:-size], names[size:], size), 2 * size
        rest = length - size
        found.append(_join(names[:len(names) - rest], names[rest:], length) if rest else names)
    return found


def _lowest(names: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive names."""
    size = 1
    while 2 * size <= width:
        names, size = np.minimum(names[:-size], names[size:]), 2 * size
    rest = width - size
    return np.minimum(names[:len(names) - rest], names[rest:]) if rest else names


def _windows(body: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The name of each window of ``length`` bytes, and its spokesman."""
    count = max(0, len(body) - length + 1)
    windows, spokesmen = np.empty(count, np.uint64), np.empty(count, np.uint64)
    for at in range(0, count, _AT_ONCE):
        short, windows[at:at + _AT_ONCE] = _names(body[at:at + _AT_ONCE + length - 1], (_SHORT, length))
        spokesmen[at:at + _AT_ONCE] = _lowest(short, length - _SHORT + 1)
    # The smallest names are all small: spread them, so that ranges of names hold equal shares.
    return windows, spokesmen * np.uint64(0x9E3779B97F4A7C15)


def _starts(*sorted_keys: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it in any key."""
    new = np.ones(len(sorted_keys[0]), bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in sorted_keys])
    return new


class _Block:
    """The windows of a block's documents, in runs that have one spokesman."""

    def __init__(self, ends: bytes, ranks: bytes, body: bytes, length: int):
        self.ends, ranks = np.frombuffer(ends, "<i8"), np.frombuffer(ranks, "<i8")
        self.body, self.length = np.frombuffer(body, np.uint8), length
        windows, spokesmen = _windows(self.body, length)
        sizes = np.diff(self.ends, prepend=0)
        inside = np.ones(len(windows), bool)
        for end, size in zip(self.ends.tolist(), sizes.tolist(), strict=True):
            inside[max(end - size, end - length + 1):end] = False
        self.starts = np.flatnonzero(inside)
        self.windows, spokesmen = windows[self.starts], spokesmen[self.starts]
        document = np.repeat(np.arange(len(sizes), dtype=np.int32), np.maximum(sizes - length + 1, 0))
        runs = np.flatnonzero(_starts(spokesmen, document))
        self.run_sizes = np.diff(runs, append=len(document))
        self.spokesmen = spokesmen[runs]
        #: Equal for runs of the same windows.
        self.sums = np.add.reduceat(self.windows, runs) if len(runs) else self.windows
        #: Equal for documents of equal id.
        self.ranks = ranks[document[runs]]

    def _places(self, runs: np.ndarray) -> np.ndarray:
        """The windows in the chosen runs."""
        return np.flatnonzero(np.repeat(runs, self.run_sizes))

    def spoken_for(self) -> tuple[np.ndarray, np.ndarray]:
        """The different spokesmen in order, and for each the sum over its different runs."""
        order = np.lexsort((self.sums, self.spokesmen))
        spokesmen, sums = self.spokesmen[order], self.sums[order]
        different = _starts(spokesmen, sums)
        spokesmen, sums = spokesmen[different], sums[different]
        first = np.flatnonzero(_starts(spokesmen))
        return spokesmen[first], np.add.reduceat(sums, first) if len(first) else sums

    def windows_of(self, spokesmen: np.ndarray) -> np.ndarray:
        return np.unique(self.windows[self._places(_among(self.spokesmen, spokesmen))])

    def repeated(self, known: np.ndarray, unsettled: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        """Which windows an earlier block or a smaller id in this block has.

        Earlier blocks have all windows of the ``known`` spokesmen, and of the
        ``unsettled`` ones those in ``earlier``.
        """
        order = np.lexsort((self.sums, self.spokesmen))
        spokesmen, sums, ranks = self.spokesmen[order], self.sums[order], self.ranks[order]
        new_run, new_spokesman = _starts(spokesmen, sums), _starts(spokesmen)
        # Equal runs stay in order of rank, so the first one has the smallest.
        whole, mixed = np.zeros(len(order), bool), np.zeros(len(order), bool)
        whole[order] = ranks > ranks[new_run][np.cumsum(new_run) - 1]
        groups = np.cumsum(new_spokesman) - 1
        mixed[order] = (np.bincount(groups, new_run) > 1)[groups]
        found = np.repeat(whole | _among(self.spokesmen, known), self.run_sizes)

        near = self._places(_among(self.spokesmen, unsettled))
        found[near] |= _among(self.windows[near], earlier)
        near = self._places(mixed & ~whole)
        rank = np.repeat(self.ranks, self.run_sizes)[near]
        _, first, place = np.unique(self.windows[near], return_index=True, return_inverse=True)
        found[near] |= rank > rank[first][place]
        return found

    def covered(self, repeated: np.ndarray) -> np.ndarray:
        """Which bytes lie in a repeated window."""
        depth = np.zeros(len(self.body) + 1, np.int32)
        starts = self.starts[repeated]
        depth[starts] += 1
        depth[starts + self.length] -= 1
        return np.cumsum(depth[:-1]) > 0


def _among(names: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each name is in the sorted ``known``."""
    if not len(known):
        return np.zeros(len(names), bool)
    return known[np.minimum(np.searchsorted(known, names), len(known) - 1)] == names


def _received(parts: pa.Scalar) -> np.ndarray:
    return np.sort(np.frombuffer(b"".join(parts.as_py() or []), np.uint64))


def _write_blocks(docs: DataFrame) -> DataFrame:
    """``docs`` in blocks of ascending ids, stored in buckets so that joins by block don't move the texts."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, size = TaskContext.get().partitionId() << 32, [], 0

        def block() -> pa.RecordBatch:
            rows = pa.Table.from_batches(held).combine_chunks()
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, (rest := rows.drop_columns(["_text"]).append_column(
                    "_null", pc.is_null(rows["_text"]))).schema) as out:
                out.write_table(rest)
            texts = [t.as_py() or b"" for t in rows["_text"]]
            ids = rows["doc_id"].to_pylist()
            ranks = np.cumsum([a != b for a, b in zip(ids, ids[:1] + ids[:-1], strict=True)])
            return pa.record_batch({
                "block": pa.array([number], pa.int64()), "rest": pa.array([sink.getvalue().to_pybytes()], pa.binary()),
                "ends": pa.array([np.cumsum([len(t) for t in texts]).astype("<i8").tobytes()], pa.binary()),
                "ranks": pa.array([ranks.astype("<i8").tobytes()], pa.binary()), "body": pa.array([b"".join(texts)], pa.binary())})

        last = None
        for batch in bounded(batches, "_text", BLOCK_BYTES // 4):
            # Rows that repeat an id stay in one block.
            if size >= BLOCK_BYTES and batch["doc_id"][0].as_py() != last:
                yield block()
                number, held, size = number + 1, [], 0
            held.append(batch)
            size += batch["_text"].nbytes
            last = batch["doc_id"][-1].as_py()
        if held:
            yield block()

    spark = docs.sparkSession
    rows = docs.select(*[c for c in docs.columns if c != "text"], F.col("text").cast("binary").alias("_text"))
    blocks = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(
        pack, "block long, rest binary, ends binary, ranks binary, body binary")
    name = f"text_blocks_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks.write.bucketBy(buckets, "block").option("compression", "zstd").option("path", new_run_folder(spark, "text-blocks")).saveAsTable(name)
    return spark.table(name)


def _send(block: int, names: np.ndarray, sums: np.ndarray, buckets: int) -> pa.RecordBatch:
    """A block's sorted names and their sums, split by range into buckets."""
    cuts = np.searchsorted(names, np.array([(b << 64) // buckets for b in range(1, buckets)], np.uint64))
    filled = np.flatnonzero(np.diff(cuts, prepend=0, append=len(names)))
    parts = [[p.tobytes() for p in np.split(x, cuts)] if len(x) else [b""] * buckets for x in (names, sums)]
    return pa.record_batch({"bucket": pa.array(filled.astype(np.int32)), "block": pa.array([block] * len(filled), pa.int64()),
                            "names": pa.array([parts[0][i] for i in filled], pa.binary()),
                            "sums": pa.array([parts[1][i] for i in filled], pa.binary())})


def _answer(sent: DataFrame) -> DataFrame:
    """What each block learns about its names from the others.

    ``known``: those that an earlier block has with the same sum; ``unsettled``: other
    ones that a block has with another sum.  Names sent without sums have equal ones.
    """

    def compare(table: pa.Table) -> pa.Table:
        blocks = table["block"].to_numpy()
        order = np.argsort(blocks)
        names, sums = ([np.frombuffer(x.as_py(), np.uint64) for x in table[c]] for c in ("names", "sums"))
        owner = np.repeat(np.arange(len(order), dtype=np.int32), [len(names[i]) for i in order])
        names, sums = (np.concatenate([x[i] for i in order]) for x in (names, sums))
        by_name = np.lexsort((sums, names)) if len(sums) else np.argsort(names, kind="stable")
        names, owner = names[by_name], owner[by_name]
        new_name = _starts(names)
        new_sum = _starts(names, sums[by_name]) if len(sums) else new_name
        groups = np.cumsum(new_name) - 1
        unsettled = new_sum & (np.bincount(groups, new_sum) > 1)[groups]
        columns = {"block": pa.array(blocks[order])}
        for column, chosen in (("known", ~new_sum), ("unsettled", unsettled)):
            by_owner = np.argsort(owner[chosen], kind="stable")
            cuts = np.searchsorted(owner[chosen][by_owner], np.arange(1, len(order)))
            columns[column] = pa.array([p.tobytes() for p in np.split(names[chosen][by_owner], cuts)], pa.binary())
        return pa.table(columns)

    told = sent.groupBy("bucket").applyInArrow(compare, "block long, known binary, unsettled binary")
    return told.where("length(known) + length(unsettled) > 0").groupBy(F.col("block").alias("_block")).agg(
        F.collect_list("known").alias("known"), F.collect_list("unsettled").alias("unsettled"))


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """Take out of each text the bytes covered by a ``length``-byte string that a smaller doc_id also has.

    Returns the columns of ``docs`` (doc_id, text and any others) and ``removal``, a
    struct of n_bytes, n_removed, n_spans (runs of removed bytes) and kept (the bytes
    that stay).  ``text`` becomes what is kept, where a character stays if any of its
    bytes does.  Strings are judged on the whole input.  A null text has no bytes and
    stays null; null ids count as equal and smaller than any other; rows that repeat an
    id never take anything from each other.
    """
    if length <= _SHORT:
        raise ValueError(f"length must be over {_SHORT}")
    if "removal" in docs.columns or "_text" in docs.columns:
        raise ValueError("docs can't have a column removal or _text")
    blocks = _write_blocks(docs)
    buckets = max(1, blocks.select("block").count() // BLOCKS_PER_BUCKET)
    columns = ["ends", "ranks", "body"]

    def short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, *data in zip(*(batch[c] for c in ["block", *columns]), strict=True):
                yield _send(block.as_py(), *_Block(*(d.as_py() for d in data), length).spoken_for(), buckets)

    def long(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, unsettled, *data in zip(*(batch[c] for c in ["block", "unsettled", *columns]), strict=True):
                windows = _Block(*(d.as_py() for d in data), length).windows_of(_received(unsettled))
                yield _send(block.as_py(), windows, windows[:0], buckets)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rest, known, unsettled, earlier, *data in zip(
                    *(batch[c] for c in ["rest", "known", "unsettled", "earlier", *columns]), strict=True):
                windows = _Block(*(d.as_py() for d in data), length)
                gone = windows.covered(windows.repeated(*map(_received, (known, unsettled, earlier))))
                yield _cut_texts(pa.ipc.open_stream(rest.as_py()).read_all(), windows, gone)

    sent = "bucket int, block long, names binary, sums binary"
    told = staged(_answer(blocks.select("block", *columns).mapInArrow(short, sent)), "shared-names")
    asked = blocks.select("block", *columns).join(told.select("_block", "unsettled"), F.col("block") == F.col("_block")).drop("_block")
    earlier = _answer(asked.mapInArrow(long, sent)).select("_block", F.col("known").alias("earlier"))
    told = told.join(earlier, "_block", "left")
    told = blocks.join(told, F.col("block") == F.col("_block"), "left").drop("_block")
    rest = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text")
    out = told.mapInArrow(cut, f"{rest}, text string, removal struct<n_bytes: long, n_removed: long, n_spans: long, kept: binary>")
    return out.select(*docs.columns, "removal")


def _cut_texts(rest: pa.Table, block: _Block, gone: np.ndarray) -> pa.RecordBatch:
    texts, removal, start = [], [], 0
    for end in block.ends.tolist():
        body, cut = block.body[start:end], gone[start:end]
        spans = int(np.count_nonzero(np.diff(cut.astype(np.int8), prepend=0) == 1))
        kept = body[~cut].tobytes()
        removal.append({"n_bytes": end - start, "n_removed": int(np.count_nonzero(cut)), "n_spans": spans, "kept": kept})
        if spans:
            heads = np.flatnonzero((body & 0xC0) != 0x80)
            whole = np.logical_and.reduceat(cut, heads)
            kept = body[~np.repeat(whole, np.diff(heads, append=len(body)))].tobytes()
        texts.append(kept.decode("utf-8", "replace"))
        start = end
    null = rest["_null"].to_pylist()
    rest = rest.drop_columns(["_null"]).combine_chunks()
    kinds = pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])
    table = rest.append_column("text", pa.array([None if n else t for n, t in zip(null, texts, strict=True)], pa.string()))
    return table.append_column("removal", pa.array(removal, kinds)).to_batches()[0]
