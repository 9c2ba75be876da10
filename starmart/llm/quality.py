"""Document quality from the text and from the site it comes from.

A logistic regression over measures of the text gives each document's own evidence.
Sites and their sections get posterior rates of good documents: a section's rate is
drawn towards its site's, and the site's towards the rate of all documents, the more
so the fewer documents they have.  How strongly is estimated from how much the rates
differ between groups.  A document's odds are its own evidence times the odds of its
section against those of all documents.

Insults don't show in such measures, so a second regression judges toxicity by the
words that toxic documents have far more often than others.
"""

from __future__ import annotations

import functools
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import bounded
from starmart.llm.staging import staged

#: Labelled documents that the regression is fitted on, chosen by a hash of their ids.
SAMPLE = 20_000
#: Words that toxicity is judged by, at most, and in how many labelled toxic documents each must be.
WORDS, LEAST_TOXIC = 200, 5


@functools.cache
def _kinds() -> np.ndarray:
    """The kind of each character up to U+FFFF: 0 other, 1 letter, 2 capital, 3 digit, 4 symbol, 5 space, 6 bar."""
    kinds = {"Lu": 2, "L": 1, "N": 3, "P": 4, "S": 4, "Z": 5}
    table = np.array([kinds.get(c := unicodedata.category(chr(i)), kinds.get(c[0], 0)) for i in range(1 << 16)], np.uint8)
    table[[9, 10, 11, 12, 13]], table[[ord("."), ord(",")]], table[ord("|")] = 5, 0, 6
    return table


MEASURES = ["letters", "capitals", "digits", "symbols", "spaces", "bars", "different_words", "length"]


def measure(text: str) -> list[float]:
    """MEASURES of ``text``: shares of its characters and words, and its length, between 0 and about 1."""
    characters = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    counts = np.bincount(_kinds()[np.minimum(characters, 0xFFFF)], minlength=7)
    counts[1] += counts[2]
    words = text.split()
    return [*(counts[1:] / max(1, len(text))), len(set(words)) / max(1, len(words)), float(np.log1p(len(text))) / 12]


def _toxic_words(docs: DataFrame, known: DataFrame) -> list[str]:
    """The words that stand out most in the toxic documents of ``known`` (doc_id, toxic)."""
    rate = known.agg(F.avg("toxic")).first()[0]
    if not rate:
        return []
    words = F.array_remove(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+")), "")
    counts = docs.select("doc_id", "text").join(F.broadcast(known.where("toxic is not null")), "doc_id").select("toxic", F.explode(words).alias("word")).groupBy("word").agg(
        F.count("*").alias("n"), F.sum("toxic").alias("toxic")).where(F.col("toxic") >= LEAST_TOXIC)
    excess = (F.col("toxic") - rate * F.col("n")) / F.sqrt("n")
    return [r.word for r in counts.where(excess > 0).orderBy(excess.desc(), "word").limit(WORDS).collect()]


def _measured(docs: DataFrame, site: str, section: str, toxic_words: list[str]) -> DataFrame:
    places = {w: i for i, w in enumerate(toxic_words)}

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            found = np.array([measure(t.as_py() or "") for t in batch["text"]]).reshape(-1, len(MEASURES))
            words = [[places[w] for w in places.keys() & set(re.findall(r"[^\W_]+", (t.as_py() or "").lower()))] for t in batch["text"]]
            yield pa.record_batch([*batch.columns[:3], *(pa.array(c) for c in found.T), pa.array(words, pa.list_(pa.int32()))],
                                  names=["doc_id", "site", "section", *MEASURES, "toxic_words"])

    columns = docs.select(F.col("doc_id").cast("long"), F.col(site).cast("string").alias("site"),
                          F.col(section).cast("string").alias("section"), "text")
    return columns.mapInArrow(rows, "doc_id long, site string, section string, " + ", ".join(f"{m} double" for m in MEASURES) + ", toxic_words array<int>")


def fit(features: np.ndarray, good: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Weights (the last one constant) of a logistic regression on the features and their squares, by Newton's method."""
    x = np.hstack([features, features**2, np.ones((len(features), 1))])
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (good - p) - ridge * weights
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge * np.eye(len(weights)), slope)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _weights(features: np.ndarray, labels: np.ndarray, otherwise: float, ridge: float = 1e-2) -> np.ndarray:
    """``fit`` on the rows that have a label, or the constant ``otherwise`` if they don't have labels of both kinds."""
    labelled = ~np.isnan(labels)
    if len(set(labels[labelled] >= 0.5)) < 2:
        return np.array([0.0] * 2 * features.shape[1] + [otherwise])
    return fit(features[labelled], labels[labelled], ridge)


def _odds(p: Column) -> Column:
    kept = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), p))
    return F.ln(kept / (1 - kept))


def _strength(groups: DataFrame) -> float:
    """How many documents the rate above counts for, from the spread of ``groups`` (n, total, squares)."""
    row = groups.where("n > 1").agg(
        F.sum(F.expr("squares - total * total / n")), F.sum(F.expr("n - 1")), F.variance(F.expr("total / n")), F.avg(1 / F.col("n"))).first()
    if row[2] is None or not row[1]:
        return 1.0
    within = row[0] / row[1]
    between = max(row[2] - within * row[3], 1e-6)
    return float(min(max(within / between, 1.0), 1e6))


def judge(docs: DataFrame, labels: DataFrame, site: str = "source", section: str = "lang") -> DataFrame:
    """Judge every row of ``docs`` (doc_id, text, a site and a section column) by ``labels`` (doc_id, quality and maybe toxic, each 0 or 1).

    Returns doc_id, evidence (the text's own probability of being good), site_rate,
    section_rate, probability, keep (whether that is at least a half), toxicity (the
    probability of being toxic) and toxic (whether that is at least a half).  A null text
    is empty, null sites and sections are groups of their own, labels that contradict
    each other for an id are averaged, and without labels of both kinds all is kept and
    nothing is toxic.
    """
    if "toxic" not in labels.columns:
        labels = labels.withColumn("toxic", F.lit(None).cast("int"))
    known = labels.where("doc_id is not null and (quality is not null or toxic is not null)").groupBy("doc_id").agg(
        F.avg("quality").alias("quality"), F.avg("toxic").alias("toxic"))
    known = staged(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE), "labels")
    toxic_words = _toxic_words(docs, known.select("doc_id", "toxic"))
    rows, names = staged(_measured(docs, site, section, toxic_words), "measures"), MEASURES
    # The broadcast table and the collected rows are as many as SAMPLE at most, unless ids repeat in docs.
    sample = rows.join(F.broadcast(known), "doc_id").select(*names, "quality", "toxic", "toxic_words").limit(2 * SAMPLE).collect()
    data = np.array([r[:-1] for r in sample], float).reshape(-1, len(names) + 2)
    has = np.zeros((len(data), len(toxic_words)))
    for i, r in enumerate(sample):
        has[i, r.toxic_words] = 1
    weights = _weights(data[:, :-2], data[:, -2], otherwise=5.0)
    toxic_weights = _weights(has, data[:, -1], otherwise=-5.0, ridge=1.0)
    logit = F.lit(float(weights[-1]))
    for i, name in enumerate(names):
        logit += F.col(name) * float(weights[i]) + F.col(name) ** 2 * float(weights[len(names) + i])
    # A word is there or not, so its square weighs as much as itself.
    by_word = F.array(*[F.lit(float(w)) for w in toxic_weights[:-1].reshape(2, -1).sum(0)]).cast("array<double>")
    toxic_logit = F.aggregate("toxic_words", F.lit(float(toxic_weights[-1])), lambda total, i: total + F.get(by_word, i))
    rows = rows.select("doc_id", "site", "section", (1 / (1 + F.exp(-logit))).alias("evidence"), (1 / (1 + F.exp(-toxic_logit))).alias("toxicity"))

    sums = [F.count("*").alias("n"), F.sum("evidence").alias("total"), F.sum(F.col("evidence") ** 2).alias("squares")]
    sections = staged(rows.groupBy("site", "section").agg(*sums), "sections")
    added = [F.sum(c).alias(c) for c in ("n", "total", "squares")]
    sites = sections.groupBy("site").agg(*added)
    overall = sections.agg(F.sum("total") / F.sum("n")).first()[0] or 0.5
    by_site, by_section = _strength(sites), _strength(sections)
    sites = sites.select(F.col("site").alias("_site"), ((F.col("total") + by_site * overall) / (F.col("n") + by_site)).alias("site_rate"))
    rates = sections.join(sites, F.col("site").eqNullSafe(F.col("_site"))).select(
        F.col("site").alias("_site"), F.col("section").alias("_section"), "site_rate",
        ((F.col("total") + by_section * F.col("site_rate")) / (F.col("n") + by_section)).alias("section_rate"))
    same = F.col("site").eqNullSafe(F.col("_site")) & F.col("section").eqNullSafe(F.col("_section"))
    odds = _odds(F.col("evidence")) + _odds(F.col("section_rate")) - _odds(F.lit(overall))
    return rows.join(rates, same).select("doc_id", "evidence", "site_rate", "section_rate", (1 / (1 + F.exp(-odds))).alias("probability"), "toxicity").select(
        "doc_id", "evidence", "site_rate", "section_rate", "probability", (F.col("probability") >= 0.5).alias("keep"),
        "toxicity", (F.col("toxicity") >= 0.5).alias("toxic"))
