"""From raw documents to packed training sequences.

Each stage takes what the one before it kept.  Rows without a doc_id can't be told
apart, so the stages that drop documents by id keep them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.quality import judge
from starmart.llm.queries import documents, pack
from starmart.llm.repeats import remove_repeats
from starmart.llm.simhash import near_duplicates
from starmart.llm.staging import staged
from starmart.sources.tables import table_path


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` except those whose doc_id is in ``ids``."""
    return docs.join(ids.select("doc_id"), "doc_id", "left_anti")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that are good enough and not toxic."""
    judged = judge(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return _without(docs, judged.where("not keep or toxic"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near-duplicates."""
    grouped = near_duplicates(docs, shingle_words=3, max_bits=2)
    return _without(docs, grouped.where("doc_id != component_id"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that documents of smaller doc_id also have; n_chars follows the text."""
    cut = remove_repeats(docs).drop("removal")
    return cut.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else cut


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's pieces and their places in training sequences."""
    return pack(docs)


STAGES = [
    ("quality", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("repeated-passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents in ``sf_dir``; each reads what the one before it wrote."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
