"""Approximate nearest neighbours by inner product, with balanced posting lists.

Vectors are clustered around centroids fitted on a bounded sample.  A vector near a
border is replicated to the lists of all centroids that are nearly as close as its
own, and long lists and their queries are split, so tasks get even shares.  A query finds its closest
centroids over a graph of centroids held in memory, and reads the lists of those
within a ratio of the closest distance.  That ratio is set on the sample, so that
nearly all true neighbours lie in the lists read.

Equal vectors count as one until the end, and inner products become distances by one
more component that gives all vectors the same length.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.staging import staged

#: Vectors that centroids are fitted on, sample vectors for each centroid, and vectors or queries in a part of a list.
SAMPLE, PER_CENTROID, PART = 20_000, 250, 5_000
#: A vector joins every list whose centroid is at most so many times as far as its closest one, up to COPIES lists.
BORDER, COPIES = 1.02, 3
#: Share of true neighbours in the sample that the lists read must hold.
RECALL = 0.99


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T, 0))


def _lift(vectors: np.ndarray, longest: float) -> np.ndarray:
    """The vectors with one more component, so that all are as long as the longest."""
    return np.hstack([vectors, np.sqrt(np.maximum(longest**2 - (vectors**2).sum(1), 0))[:, None]])


class Centroids:
    """Cluster centres with a connected graph that links each to its closest ones.

    Searches start from centres spread over all of them, since the links of a tight
    group of more centres than ``links`` hardly lead out of it.
    """

    def __init__(self, sample: np.ndarray, wanted: int, links: int = 16):
        rng = np.random.default_rng(7)
        count = max(1, len(sample) // PER_CENTROID)
        centres = sample[rng.choice(len(sample), count, replace=False)]
        for _ in range(12):
            owner = _distances(sample, centres).argmin(1)
            sums = np.zeros_like(centres)
            np.add.at(sums, owner, sample)
            sizes = np.bincount(owner, minlength=count)
            centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
        self.centres = centres
        apart = _distances(centres, centres)
        self.links, self.graph = links, self._link(apart, links)
        self.starts, away = [0], apart[0]
        while len(self.starts) < min(links, count):
            self.starts.append(int(away.argmax()))
            away = np.minimum(away, apart[self.starts[-1]])
        self.ratio = self._set_ratio(sample, wanted)

    @staticmethod
    def _link(apart: np.ndarray, links: int) -> list[list[int]]:
        """The closest centres of each, links in both directions, and the shortest link between parts that have none."""
        graph = [set(near) for near in apart.argsort(1)[:, 1:links + 1].tolist()]
        for i, near in enumerate(list(map(list, graph))):
            for j in near:
                graph[j].add(i)
        while True:
            reached, queue = {0}, [0]
            while queue:
                new = graph[queue.pop()] - reached
                reached |= new
                queue.extend(new)
            inside, outside = sorted(reached), sorted(set(range(len(graph))) - reached)
            if not outside:
                return [sorted(near) for near in graph]
            between = apart[np.ix_(inside, outside)]
            i, j = np.unravel_index(between.argmin(), between.shape)
            graph[inside[i]].add(outside[j])
            graph[outside[j]].add(inside[i])

    def _set_ratio(self, sample: np.ndarray, wanted: int) -> float:
        queries = sample[:: max(1, len(sample) // 300)].copy()
        queries[:, -1] = 0
        near = (-(queries @ sample.T)).argsort(1)[:, :wanted]
        owner = _distances(sample, self.centres).argmin(1)
        to = _distances(queries, self.centres)
        ratios = np.take_along_axis(to, owner[near], 1) / np.maximum(to.min(1), 1e-12)[:, None]
        return float(np.quantile(ratios, RECALL))

    def search(self, query: np.ndarray) -> list[int]:
        """Centroids within the ratio of the closest one, found by walking the graph from near to far."""
        away = lambda i: float(np.linalg.norm(self.centres[i] - query))
        queue, found = [(away(i), i) for i in self.starts], []
        heapq.heapify(queue)
        seen, closest = set(self.starts), queue[0][0]
        while queue:
            distance, at = heapq.heappop(queue)
            if distance > self.ratio * closest * 1.05 and len(found) >= self.links:
                break
            found.append((distance, at))
            for i in self.graph[at]:
                if i not in seen:
                    seen.add(i)
                    heapq.heappush(queue, (d := away(i), i))
                    closest = min(closest, d)
        return [i for d, i in found if d <= self.ratio * closest + 1e-9]

    def owners(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """The lists that each vector belongs to."""
        for row in _distances(vectors, self.centres):
            near = row.argsort()[:COPIES]
            yield near[row[near] <= BORDER * row[near[0]] + 1e-12]


def _dealt(posted: DataFrame, asked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides of each list in parts of about PART rows at most, copied so that every two parts of a list meet once."""
    parts = lambda df, name: df.groupBy("list").agg(F.ceil(F.count("*") / PART).cast("int").alias(name))
    sizes = F.broadcast(parts(posted, "parts").join(parts(asked, "query_parts"), "list"))
    dealt = lambda key, count: F.pmod(F.xxhash64(key), count).cast("int")
    each = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    return (posted.join(sizes, "list").select("list", "key", "embedding", dealt("key", "parts").alias("part"), each("query_parts").alias("query_part")),
            asked.join(sizes, "list").select("list", "query_id", "embedding", dealt("query_id", "query_parts").alias("query_part"), each("parts").alias("part")))


def nearest(vectors: DataFrame, is_query: str, wanted: int = 20) -> DataFrame:
    """The ``wanted`` nearest other rows for each row of ``vectors`` (vec_id, embedding) where SQL ``is_query`` holds.

    Returns query_id, rank (from 1), vec_id and score, the inner product in double
    precision; ties go to the smaller vec_id.  Vectors that are null, zero, hold null or
    non-finite components or have another length than most take no part.
    """
    plain = F.col("embedding").cast("array<double>")
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.where("vec_id is not null and embedding is not null").select(F.col("vec_id").cast("long"), plain.alias("embedding"))
    usable = usable.where(~bad & F.exists("embedding", lambda x: x != 0))
    usual = usable.groupBy(F.size("embedding").alias("d")).count().orderBy(F.desc("count"), "d").first()
    empty = "query_id long, rank int, vec_id long, score double"
    if usual is None:
        return vectors.sparkSession.createDataFrame([], empty)
    usable = usable.where(F.size("embedding") == usual.d).withColumn("asks", F.expr(is_query))

    # Of equal vectors, no query needs more than the smallest ids, one of which may be its own.
    same = Window.partitionBy("embedding").orderBy("vec_id")
    kept = usable.withColumn("n", F.row_number().over(same)).where(F.col("n") <= wanted + 1)
    distinct = staged(kept.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"), F.min("vec_id").alias("key")), "vectors")
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))
    longest = distinct.agg(F.max(norm)).first()[0]
    sample = distinct.orderBy(F.xxhash64("key")).limit(SAMPLE).select("embedding").collect()
    centroids = vectors.sparkSession.sparkContext.broadcast(Centroids(_lift(np.array([r[0] for r in sample]), longest), wanted))

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = list(centroids.value.owners(_lift(np.array(batch["embedding"].to_pylist()), longest)))
            rows = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
            yield pa.record_batch({"list": pa.array(np.concatenate(lists).astype(np.int32)), "key": batch["key"].take(pa.array(rows)),
                                   "embedding": batch["embedding"].take(pa.array(rows))})

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = np.array(batch["embedding"].to_pylist())
            lists = [centroids.value.search(np.append(p, 0.0)) for p in points]
            rows = pa.array(np.repeat(np.arange(len(lists)), [len(x) for x in lists]))
            yield pa.record_batch({"list": pa.array(np.concatenate(lists).astype(np.int32)), "query_id": batch["vec_id"].take(rows),
                                   "embedding": batch["embedding"].take(rows)})

    posted = staged(distinct.select("key", "embedding").mapInArrow(post, "list int, key long, embedding array<double>"), "postings")
    asked = staged(usable.where("asks").select("vec_id", "embedding").mapInArrow(ask, "list int, query_id long, embedding array<double>"), "questions")
    split, asked = _dealt(posted, asked)

    def compare(queries: pd.DataFrame, postings: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(postings):
            points, keys = np.stack(postings["embedding"]), postings["key"].to_numpy()
            for start in range(0, len(queries), 500):
                part = queries.iloc[start:start + 500]
                for query, scores in zip(part["query_id"], np.stack(part["embedding"]) @ points.T, strict=True):
                    # One more than wanted, since the query's own vector may be among them; equal scores all stay.
                    least = np.partition(scores, -wanted - 1)[-wanted - 1] if len(scores) > wanted + 1 else -np.inf
                    best = np.flatnonzero(scores >= least - 1e-9)
                    found.append(pd.DataFrame({"query_id": query, "key": keys[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": pd.Series(dtype="int64"), "key": pd.Series(dtype="int64")})

    group = ["list", "part", "query_part"]
    pairs = asked.groupBy(*group).cogroup(split.groupBy(*group)).applyInPandas(compare, "query_id long, key long").distinct()
    own = usable.where("asks").select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("asked"))
    product = F.aggregate(F.zip_with("asked", "embedding", lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x)
    scored = pairs.join(own, "query_id").join(distinct, "key").select("query_id", F.explode("ids").alias("vec_id"), product.alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scored.where("vec_id != query_id").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted).select(
        "query_id", "rank", "vec_id", "score")
