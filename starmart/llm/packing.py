"""Packing of tokenised documents into training sequences of fixed length.

Documents are cut only where they exceed a sequence.  The pieces are packed by
best fit, longest first; then a local search exchanges pieces between sequences
that still have room, always filling the fuller one further, until the emptiest
sequences are empty.  Pieces are packed in groups of bounded size, side by side,
which costs at most about one sequence for each group.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm import tokens
from starmart.llm.batches import bounded
from starmart.llm.staging import staged

#: Pieces packed together, and how many sequences the local search looks at together.
GROUP_PIECES, SEARCHED = 50_000, 60


def cut_documents(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int, keep_ids: bool = False) -> DataFrame:
    """Encode ``docs`` (doc_id, text), end each with ``end_id`` and cut them into pieces.

    One row per piece: doc_id, piece (from 0), start (the document's ids before it),
    length, ids_crc32 and, with ``keep_ids``, the ids as little-endian unsigned 32-bit
    integers.  A null text is empty; repeated rows each get their own pieces.
    """
    definition = tokens.read_tokenizer(tokenizer_path)
    fields = [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
              ("ids_crc32", pa.int64()), *([("ids", pa.binary())] if keep_ids else [])]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = tokens.text_encoder(definition), np.uint32(end_id).tobytes()
        for batch in bounded(batches, "text", tokens.LOOKED_UP):
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode(batch["text"]), strict=True):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part), part)[:len(fields)])
            columns = zip(*rows, strict=True) if rows else [[]] * len(fields)
            yield pa.record_batch([pa.array(c, kind) for c, (_, kind) in zip(columns, fields, strict=True)], pa.schema(fields))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids)


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of indices into ``lengths``: each item, longest first, goes where it leaves least room."""
    bins: list[list[int]] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if a bin has room for exactly r more
    for i in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        length = lengths[i]
        if fitting := rooms >> length:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, len(bins)
            bins.append([])
        bins[chosen].append(i)
        with_room[room - length].append(chosen)
        rooms |= 1 << (room - length)
    return bins


def _exchange(giver: list[int], taker: list[int], least: int, room: int, lengths: list[int]) -> tuple[int, list[int]] | None:
    """The item to take from ``giver`` and up to two to give back, so that ``taker`` gains most: over ``least``, within its room."""
    returns = {0: []} | {lengths[j]: [j] for j in taker}
    by_length = list({lengths[j]: j for j in taker}.values())
    returns |= {lengths[j] + lengths[k]: [j, k] for n, j in enumerate(by_length) for k in by_length[:n]
                if lengths[j] + lengths[k] not in returns}
    gains = [(lengths[i] - back, i, back) for i in giver for back in returns if least < lengths[i] - back <= room]
    if not gains:
        return None
    _, item, back = max(gains)
    return item, returns[back]


def _search(bins: list[list[int]], lengths: list[int], capacity: int, spare: int) -> list[list[int]]:
    """Exchange pieces between ``bins`` until no exchange increases the sum of squared fills, or ``spare`` bins are empty."""
    fills = {id(b): sum(lengths[i] for i in b) for b in bins}
    fill = lambda b: fills[id(b)]
    gained = True
    while gained and sum(not b for b in bins) < spare:
        gained = False
        bins.sort(key=fill)
        for giver in bins:
            for taker in reversed(bins):
                while giver and taker and giver is not taker and fill(taker) < capacity and (found := _exchange(
                        giver, taker, max(0, fill(giver) - fill(taker)), capacity - fill(taker), lengths)):
                    item, back = found
                    giver.remove(item)
                    taker.append(item)
                    for i in back:
                        taker.remove(i)
                        giver.append(i)
                    moved = lengths[item] - sum(lengths[i] for i in back)
                    fills[id(giver)] -= moved
                    fills[id(taker)] += moved
                    gained = True
            if gained and not giver:
                break
    return [b for b in bins if b]


def improve(bins: list[list[int]], lengths: list[int], capacity: int, searched: int = SEARCHED) -> list[list[int]]:
    """Empty bins by exchanges between those that have room.

    They are searched in sets of about ``searched`` bins, each with emptier and fuller ones,
    and dealt anew as long as any set loses a bin.  An exchange increases the sum of the
    squared fills, so the search ends.  It also ends when no packing could have fewer bins.
    """
    fewest = -(-sum(lengths) // capacity)
    fill = lambda b: sum(lengths[i] for i in b)
    before = len(bins) + 1
    while fewest < len(bins) < before:
        before = len(bins)
        ordered = sorted(bins, key=fill)
        low = [b for b in ordered if fill(b) < capacity]
        bins = ordered[len(low):]
        sets = -(-len(low) // searched)
        for n in range(sets):
            others = sum(len(low[m::sets]) for m in range(n + 1, sets))
            chosen = low[n::sets]
            bins += _search(chosen, lengths, capacity, len(bins) + others + len(chosen) - fewest)
    return bins


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add sequence_id and offset to ``pieces`` (length and any other columns).

    A sequence's pieces follow each other from offset 0 without gaps.  Lengths are
    between 1 and ``capacity``.  Pieces are dealt evenly over the groups, whatever
    their documents are.
    """
    kept = staged(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    groups = max(1, -(-kept.count() // GROUP_PIECES))
    # Row numbers start anew, far apart, in each part of the table: mix them before dealing.
    dealt = kept.select("_row", "length", F.pmod(F.xxhash64("_row"), F.lit(groups)).alias("_group"))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("_row", ignore_index=True)
        lengths = group["length"].tolist()
        sequence, offset = np.zeros(len(group), np.int64), np.zeros(len(group), np.int64)
        for number, members in enumerate(improve(best_fit(lengths, capacity), lengths, capacity)):
            sequence[members] = (int(group["_group"][0]) << 32) + number
            offset[members] = np.cumsum([0, *(lengths[i] for i in members[:-1])])
        return pd.DataFrame({"_row": group["_row"], "sequence_id": sequence, "offset": offset})

    places = dealt.groupBy("_group").applyInPandas(pack, "_row long, sequence_id long, offset long")
    return kept.join(places, "_row").drop("_row")
