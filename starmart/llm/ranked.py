"""Ranked search: the documents that suit each item of a query set best.

Documents are taken in blocks.  In each, the impacts of terms in documents lie on a grid
of terms and documents, kept as a compressed quadtree whose cells hold the greatest
impact below them.  An item goes down the paths of all its terms together, the most
promising ranges of documents first, and leaves out those that can't reach its best
documents so far.
"""

from __future__ import annotations

import heapq
import itertools
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.batches import bounded
from starmart.llm.staging import staged

#: Documents in a block, terms of the items that are searched together, and ranges of documents opened at once.
BLOCK_DOCUMENTS, ITEM_TERMS, OPENED = 1 << 13, 1 << 20, 128
_WORDS = bytes(i if i > 127 or chr(i).isalnum() else 32 for i in range(256)).lower()
#: Where a cell's child lies among its children, by the set of these and the child's number; -1 if there is none.
_CHILD = np.array([[bin(held & ((1 << i) - 1)).count("1") if held >> i & 1 else -1 for i in range(4)] for held in range(16)])
_BLOCK = "docs binary, lengths binary, terms binary, places binary, counts binary, found array<struct<term:int,docs:long>>"


def split_terms(text: str | None) -> list[bytes]:
    """The terms of a text: runs of letters, digits and characters beyond ASCII, with A to Z in lower case."""
    return (text or "").encode().translate(_WORDS).split()


def _spread(numbers: np.ndarray) -> np.ndarray:
    """Each number with a zero bit after every bit."""
    spread = numbers.astype(np.int64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        spread = (spread | spread << shift) & mask
    return spread


class ImpactTree:
    """A quadtree over a grid of terms and documents.

    Each level is an array of its cells that hold anything: the greatest impact, which of
    the four children exist, and the place of the first of these in the level below.
    """

    def __init__(self, terms: np.ndarray, places: np.ndarray, impacts: np.ndarray):
        self.depth = int(max(terms.max(initial=0), places.max(initial=0))).bit_length()
        keys = _spread(terms) << 1 | _spread(places)
        order = np.argsort(keys)
        keys, impacts = keys[order], impacts[order]
        self._greatest, self._held, self._first = [np.append(impacts, 0)], [None], [None]
        for _ in range(self.depth):
            starts = np.flatnonzero(np.diff(keys >> 2, prepend=-1))
            held = np.bitwise_or.reduceat(1 << (keys & 3), starts) if len(starts) else keys
            impacts = np.maximum.reduceat(impacts, starts) if len(starts) else impacts
            keys = keys[starts] >> 2
            for level, values in ((self._greatest, impacts), (self._held, held), (self._first, starts)):
                level.append(np.append(values, 0))  # the last stands for an empty cell

    def best(self, terms: np.ndarray, wanted: int, least: int) -> list[tuple[int, int]]:
        """(sum of impacts, place) of the ``wanted`` best documents that reach ``least``, with all that tie with the last."""
        found: list[tuple[int, int]] = []
        scores: list[int] = []
        cells = np.zeros((1, len(terms)), np.int64)
        waiting = [(-int(self._greatest[self.depth][0]) * len(terms), 0, self.depth, np.zeros(1, np.int64), cells, None)]
        numbers = itertools.count(1)
        while waiting:
            bound, _, level, ranges, cells, bounds = heapq.heappop(waiting)
            if -bound < least:
                break
            if bounds is not None and len(bounds) > OPENED:
                order = np.argsort(-bounds, kind="stable")
                later = order[OPENED:]
                heapq.heappush(waiting, (-int(bounds[later[0]]), next(numbers), level, ranges[later], cells[later], bounds[later]))
                ranges, cells = ranges[order[:OPENED]], cells[order[:OPENED]]
            if level:
                rows = (terms >> (level - 1) & 1) * 2
                halves = []
                for half in (0, 1):
                    child = _CHILD[self._held[level][cells], rows + half]
                    halves.append(np.where(child < 0, len(self._greatest[level - 1]) - 1, self._first[level][cells] + child))
                ranges, cells = np.concatenate([2 * ranges, 2 * ranges + 1]), np.concatenate(halves)
                level -= 1
            sums = self._greatest[level][cells].sum(axis=1)
            kept = sums >= least
            ranges, cells, sums = ranges[kept], cells[kept], sums[kept]
            if level and len(sums):
                heapq.heappush(waiting, (-int(sums.max()), next(numbers), level, ranges, cells, sums))
            elif len(sums):
                found += zip(sums.tolist(), ranges.tolist(), strict=True)
                scores = heapq.nlargest(wanted, scores + sums.tolist())
                least = max(least, scores[-1]) if len(scores) == wanted else least
        return [pair for pair in found if pair[0] >= least]


def _count_terms(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Blocks of documents: how many terms each has, and how often those in ``numbers``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, lengths, terms, places, counts = [], [], [], [], []

        def block() -> pa.RecordBatch:
            arrays = {"docs": (docs, "<i8"), "lengths": (lengths, "<i8"), "terms": (terms, "<i4"), "places": (places, "<i4"), "counts": (counts, "<i8")}
            columns = {name: pa.array([np.array(values, kind).tobytes()], pa.binary()) for name, (values, kind) in arrays.items()}
            found = [{"term": term, "docs": held} for term, held in Counter(terms).items()]
            return pa.record_batch(columns | {"found": pa.array([found], pa.list_(pa.struct({"term": pa.int32(), "docs": pa.int64()})))})

        for batch in bounded(batches, "text"):
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                words = split_terms(text)
                held = Counter(map(numbers.get, words))
                held.pop(None, None)
                terms += held
                counts += held.values()
                places += [len(docs)] * len(held)
                docs.append(doc_id)
                lengths.append(len(words))
                if len(docs) == BLOCK_DOCUMENTS:
                    yield block()
                    for values in (docs, lengths, terms, places, counts):
                        values.clear()
        if docs:
            yield block()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, _BLOCK)


def _search(docs: DataFrame, items: dict[int, list[bytes]], wanted: int) -> DataFrame:
    """The best documents of each block for ``items``, whose terms are looked up together."""
    numbers = {term: i for i, term in enumerate(sorted(set().union(*items.values())))}
    blocks = staged(_count_terms(docs, numbers), "term-counts")
    lengths = blocks.select("lengths").mapInArrow(
        lambda batches: (pa.record_batch({"docs": [int((n > 0).sum())], "terms": [int(n.sum())]})
                         for batch in batches for n in (np.frombuffer(row.as_buffer(), "<i8") for row in batch["lengths"])),
        "docs long, terms long")
    n_docs, n_terms = lengths.agg(F.coalesce(F.sum("docs"), F.lit(0)), F.coalesce(F.sum("terms"), F.lit(0))).first()
    weights = np.zeros(len(numbers), np.int64)
    held = blocks.select(F.inline("found")).groupBy("term").agg(F.sum("docs").alias("docs"))
    for term, docs_with in held.collect():  # as many rows as the items have terms, at most
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * docs_with + 1)))
    rows = {item: np.array([numbers[term] for term in terms]) for item, terms in items.items()}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, list[int]] = {item: [] for item in rows}
        for batch in batches:
            for row in batch.to_pylist():
                read = lambda name, kind, row=row: np.frombuffer(row[name], kind)
                docs, terms, places, counts = read("docs", "<i8"), read("terms", "<i4"), read("places", "<i4"), read("counts", "<i8")
                sizes = np.array([10 + 90 * n * n_docs // max(n_terms, 1) for n in read("lengths", "<i8").tolist()], np.int64)
                impacts = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * sizes[places]))
                tree = ImpactTree(terms, places, impacts)
                found = []
                for item, wished in rows.items():
                    scores = best[item]
                    inside = wished[wished >> tree.depth == 0]
                    here = tree.best(inside, wanted, scores[-1] if len(scores) == wanted else 1) if len(inside) else []
                    best[item] = heapq.nlargest(wanted, scores + [score for score, _ in here])
                    found += [(item, int(docs[place]), score) for score, place in here]
                if found:
                    item_ids, doc_ids, scores = zip(*found, strict=True)
                    yield pa.record_batch({"item_id": pa.array(item_ids, pa.int64()), "doc_id": pa.array(doc_ids, pa.int64()), "score": pa.array(scores, pa.int64())})

    return blocks.drop("found").mapInArrow(search, "item_id long, doc_id long, score long")


def search_documents(docs: DataFrame, items: DataFrame, wanted: int = 10) -> DataFrame:
    """The ``wanted`` documents with the highest score above 0 for each item: item_id, rank, doc_id, score.

    A term weighs more the fewer documents have it, and counts more the more often it
    occurs in a document and the shorter that is.  Equal scores rank by doc_id.  Items and
    documents without terms (null or empty) have no rows; the terms of rows with the same
    item_id are taken together; of documents with the same doc_id each has its own score.
    Items are searched in blocks of about ``ITEM_TERMS`` terms, each over all documents.
    """
    texts = items.groupBy(F.col("item_id").cast("long").alias("item_id")).agg(F.concat_ws(" ", F.collect_list("text")).alias("text"))
    found, block, held = [], {}, 0
    for item_id, text in texts.where("item_id is not null").toLocalIterator():
        if terms := sorted(set(split_terms(text))):
            block[item_id] = terms
            held += len(terms)
        if held >= ITEM_TERMS:
            found.append(_search(docs, block, wanted))
            block, held = {}, 0
    if block or not found:
        found.append(_search(docs, block, wanted))
    together = found[0]
    for more in found[1:]:
        together = together.unionByName(more)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return together.withColumn("rank", rank).where(F.col("rank") <= wanted).select("item_id", "rank", "doc_id", "score")
