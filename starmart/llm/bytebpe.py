"""Byte-level BPE over merge ranks: encoding whole texts, and decoding.

Workers split texts into the pieces that are encoded apart and pass on each distinct
piece of a group of texts once.  Spark's higher-order functions merge its bytes: a fold
that joins the neighbours of lowest rank until no two make a token.  The ids of the
pieces are then put together in the order of the texts.  No row leaves its task.
"""

from __future__ import annotations

import base64
import functools
import heapq
import itertools
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.batches import bounded

#: Where texts are split: contractions, words, numbers, symbols and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of text whose pieces are made distinct together.
GROUPED = 32 << 20
#: Bytes of the longest piece that is folded; the fold's time grows with the square of the length.
FOLDED = 200
_BUCKETS, _PLACES = 1 << 14, 1 << 10
_GROUP = "docs binary, sizes binary, places binary, pieces array<binary>"


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file (a line each: base64 of the bytes, rank), checked for ``encode_texts``.

    Merging must meet its ranks in ascending order, and every byte must be a token.
    """
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path}: not every byte is a token")
    for token in ranks:
        met = _merge_ranks(token, ranks)
        if met != sorted(met):
            raise ValueError(f"{path}: the merges that make {token!r} don't have ascending ranks")
    return ranks


def _merge_ranks(token: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ranks of the merges of ``token``'s bytes, in the order in which they take place."""
    parts, met = [token[i:i + 1] for i in range(len(token))], []
    while len(parts) > 1:
        lowest, at = min((ranks.get(parts[i] + parts[i + 1], len(ranks)), i) for i in range(len(parts) - 1))
        if lowest == len(ranks):
            break
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
        met.append(lowest)
    return met


@functools.lru_cache(1)
def _taken_for_symbols() -> dict[int, str]:
    """Characters that ``regex`` takes for letters or numbers and the tiktoken library for symbols.

    The two know different versions of Unicode; the others are in the same classes.
    """
    characters = "".join(map(chr, itertools.chain(range(0xD800), range(0xE000, 0x110000))))
    known = set()
    for kind in (r"\p{L}", r"\p{N}"):
        plain = tiktoken.Encoding(kind, pat_str=kind, mergeable_ranks={bytes([i]): i for i in range(256)}, special_tokens={})
        known.update(bytes(plain.encode_ordinary(characters)).decode())
    return {ord(character): "\0" for character in set(regex.findall(r"[\p{L}\p{N}]", characters)) - known}


def split_text(text: str) -> Iterator[list[str]]:
    """The pieces of ``text`` that are encoded apart, in lists of bounded length."""
    newer = _taken_for_symbols()
    seen = text if newer.keys().isdisjoint(map(ord, set(text))) else text.translate(newer)
    if seen is text and len(text) < 1 << 20:
        yield regex.findall(PATTERN, text)
        return
    found = regex.finditer(PATTERN, seen)
    while part := [text[match.start():match.end()] for match in itertools.islice(found, 1 << 18)]:
        yield part


def _group(docs: list[pa.Array], sizes: list[int], pieces: list[pa.Array]) -> pa.RecordBatch:
    distinct = pa.concat_arrays([pa.array([], pa.string()), *pieces]).dictionary_encode()
    return pa.record_batch({
        "docs": pa.array([np.concatenate(docs).astype("<i8").tobytes()], pa.binary()),
        "sizes": pa.array([np.array(sizes, "<i8").tobytes()], pa.binary()),
        "places": pa.array([distinct.indices.to_numpy().astype("<i4").tobytes()], pa.binary()),
        "pieces": pa.ListArray.from_arrays([0, len(distinct.dictionary)], distinct.dictionary.cast(pa.binary())),
    })


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each group of texts: ids, pieces per text, the place of each in ``pieces``, and these, each once."""
    docs, sizes, pieces, held = [], [], [], 0
    for batch in bounded(batches, "text"):
        docs.append(batch["doc_id"].to_numpy())
        for text in batch["text"].to_pylist():
            found = [pa.array(part, pa.string()) for part in split_text(text or "")]
            sizes.append(sum(map(len, found)))
            pieces += found
        held += batch["text"].nbytes
        if held >= GROUPED:
            yield _group(docs, sizes, pieces)
            docs, sizes, pieces, held = [], [], [], 0
    if docs:
        yield _group(docs, sizes, pieces)


def rank_map(spark: SparkSession, ranks: dict[bytes, int]) -> Column:
    """The ranks as one literal: small maps in the order of their tokens' checksums, since Spark reads maps from end to end."""
    buckets: list[dict[bytes, int]] = [{} for _ in range(_BUCKETS)]
    for token, rank in ranks.items():
        buckets[zlib.crc32(token) % _BUCKETS][token] = rank
    return spark.createDataFrame([(buckets,)], "ranks array<map<binary,int>>").scalar()


def fold_merges(piece: Column, ranks: Column) -> Column:
    """The ids of ``piece``: a fold of its possible merges in the order of their ranks, from left to right.

    A merge is a token found in the piece.  ``cuts`` has a character for each place between
    bytes, 1 where parts meet; a merge takes place if it spans two whole parts, and removes
    the cut between them.  Later merges never make an earlier one possible (``read_ranks``
    checks that), so that one pass is enough.
    """
    rank = lambda start, size: F.element_at(
        ranks[(F.crc32(F.substring(piece, start, size)) % _BUCKETS).cast("int")], F.substring(piece, start, size))
    size, start = lambda merge: (merge % _PLACES).cast("int"), lambda merge: (F.shiftright(merge, 10) % _PLACES).cast("int")

    merges = F.flatten(F.transform(F.sequence(F.lit(1), F.length(piece) - 1), lambda i: F.transform(
        F.sequence(F.lit(2), F.length(piece) - i + 1),
        lambda n: F.shiftleft(rank(i, n).cast("long"), 20) + i * _PLACES + n)))

    def merge_parts(cuts: Column, merge: Column) -> Column:
        two_parts = F.substring(cuts, start(merge), size(merge) + 1).rlike("^10*10*1$")
        return F.when(two_parts, F.overlay(cuts, F.repeat(F.lit("0"), size(merge) - 1), start(merge) + 1)).otherwise(cuts)

    cuts = F.aggregate(F.sort_array(F.array_compact(merges)), F.repeat(F.lit("1"), F.length(piece) + 1), merge_parts)
    parts = lambda cuts: F.transform(
        F.filter(F.sequence(F.lit(1), F.length(piece)), lambda i: F.substring(cuts, i, 1) == "1"),
        lambda i: rank(i, F.position(F.lit("1"), cuts, i + 1) - i))
    whole = rank(F.lit(1), F.length(piece))
    return F.when(whole.isNotNull(), F.array(whole)).otherwise(F.transform(F.array(cuts), parts)[0])


def merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one piece, for pieces too long to fold: the same merges, with the next one taken from a heap."""
    ends = list(range(1, len(piece) + 1))
    before = list(range(-1, len(piece)))
    waiting = [(ranks[piece[i:i + 2]], i, i + 2) for i in range(len(piece) - 1) if piece[i:i + 2] in ranks]
    heapq.heapify(waiting)
    while waiting:
        _, start, end = heapq.heappop(waiting)
        middle = ends[start]
        if not start < middle < end or ends[middle] != end:
            continue  # one of the two parts has been joined to another since
        ends[start], ends[middle] = end, 0
        if end < len(piece):
            before[end] = start
        for left, right in ((before[start], end), (start, ends[end] if end < len(piece) else 0)):
            if left >= 0 and right and piece[left:right] in ranks:
                heapq.heappush(waiting, (ranks[piece[left:right]], left, right))
    ids, at = [], 0
    while at < len(piece):
        ids.append(ranks[piece[at:ends[at]]])
        at = ends[at]
    return ids


def encode_texts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """doc_id and ``ids`` (little-endian unsigned 32-bit integers) of every whole text.

    A null text is empty and has no ids; rows with equal ids or texts stay apart, each with
    its own result; other columns of ``docs`` are not read.  A text's ids must fit in 2 GB.
    """
    ranks = read_ranks(ranks_path)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                doc_ids, sizes, places = (np.frombuffer(batch[name][row].as_buffer(), kind)
                                          for name, kind in (("docs", "<i8"), ("sizes", "<i8"), ("places", "<i4")))
                ids = batch["ids"][row].values
                if ids.null_count:
                    long = {i: merge_long(batch["pieces"][row][i].as_py(), ranks) for i in np.flatnonzero(ids.is_null())}
                    ids = pa.array([long.get(i, known) for i, known in enumerate(ids.to_pylist())], pa.list_(pa.int32()))
                lengths = np.diff(ids.offsets.to_numpy())
                ends = np.cumsum(sizes)
                total = np.concatenate([[0], np.cumsum(lengths[places], dtype=np.int64)])
                bounds = np.concatenate([[0], total[ends]])
                for start in range(0, len(doc_ids), 1000):
                    stop = min(start + 1000, len(doc_ids))
                    inside = slice(ends[start - 1] if start else 0, ends[stop - 1])
                    values = ids.take(pa.array(places[inside])).flatten().to_numpy().astype("<u4").tobytes()
                    cuts = (4 * (bounds[start:stop + 1] - bounds[start])).tolist()
                    yield pa.record_batch({
                        "doc_id": pa.array(doc_ids[start:stop]),
                        "ids": pa.array([values[a:b] for a, b in itertools.pairwise(cuts)], pa.binary()),
                    })

    groups = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_split, _GROUP)
    known = groups.withColumn("ranks", rank_map(docs.sparkSession, ranks))
    ids = F.transform("pieces", lambda piece: F.when(F.length(piece) <= FOLDED, fold_merges(piece, F.col("ranks"))))
    return known.select("docs", "sizes", "places", "pieces", ids.alias("ids")).mapInArrow(join, "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded``, the bytes that the ids of ``encoded`` (doc_id, ids) stand for: their tokens' bytes, one after another."""
    ranks = read_ranks(ranks_path)
    tokens: list[bytes | None] = [None] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.array(tokens, pa.binary())
        for batch in bounded(batches, "ids"):
            ids = batch["ids"]
            lengths = pc.binary_length(ids).to_numpy() // 4
            pieces = table.take(pa.array(np.frombuffer(b"".join(ids.to_pylist()), "<u4")))
            # Neighbouring pieces lie next to each other in memory: a text is all that lies between two of their borders.
            borders = np.frombuffer(pieces.buffers()[1], "<i4")[np.concatenate([[0], np.cumsum(lengths)])]
            texts = pa.Array.from_buffers(pa.binary(), len(batch), [None, pa.py_buffer(borders.tobytes()), pieces.buffers()[2]])
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": batch["ids"], "decoded": texts})

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, decoded binary")
