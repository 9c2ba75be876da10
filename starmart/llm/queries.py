"""The operators with production settings, over the tables of one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (
    bpe,
    bytebpe,
    fingerprints,
    licenses,
    neighbours,
    packing,
    phrases,
    quality,
    ranked,
    repeats,
    sharding,
    simhash,
    wavelet,
)
from starmart.sources.tables import table_path


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents"))


def tokenizer_path() -> str:
    """The tokenizer that the queries use, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents over 24 equal shards, and where each would go among 25."""
    return sharding.assign_shards(documents(spark, folder), [1.0] * 24, [1.0] * 25).withColumn("law", F.lit("key"))


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as token shards and read back: place, length and checksum of each."""
    return wavelet.read_documents(wavelet.write_shards(documents(spark, folder), tokenizer_path(), end_id=2))


def pack(docs: DataFrame) -> DataFrame:
    """Pieces of ``docs`` with their places in sequences of 4096 tokens."""
    return packing.pack_pieces(packing.cut_documents(docs, tokenizer_path(), end_id=1, capacity=4096), capacity=4096)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack(documents(spark, folder))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and checksums of the ids and of the decoded text of every document."""
    encoded = bpe.encode_texts(documents(spark, folder), tokenizer_path())
    return bpe.decode_ids(encoded, tokenizer_path()).select(
        "doc_id", F.expr("length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of every document: three-word shingles, at most two differing bits."""
    return simhash.near_duplicates(documents(spark, folder), shingle_words=3, max_bits=2)


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without the 50-byte strings that smaller ids also have."""
    cut = repeats.remove_repeats(documents(spark, folder).select("doc_id", "text"))
    return cut.select("doc_id", "removal.n_bytes", "removal.n_removed", "removal.n_spans",
                      F.sha2("removal.kept", 256).alias("kept_sha256"))


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of a half-replaced copy, and how alike they are."""
    return fingerprints.compare_edited(documents(spark, folder))


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, and whether to keep it."""
    return quality.judge(documents(spark, folder), spark.read.parquet(table_path(folder, "labels")))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors for every twentieth vector id."""
    return neighbours.nearest(spark.read.parquet(table_path(folder, "embeddings")), "vec_id % 20 = 0", wanted=20)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices in all documents."""
    return licenses.find_licenses(documents(spark, folder))


def encode_document_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and checksums of the byte-level ids and of the decoded bytes of every document."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return bytebpe.decode_ids(bytebpe.encode_texts(documents(spark, folder), ranks), ranks).select(
        "doc_id", F.expr("length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def search_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that suit each benchmark item best."""
    return ranked.search_documents(documents(spark, folder), spark.read.parquet(table_path(folder, "benchmark")))


def mine_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of two and three words in each language."""
    return phrases.find_phrases(documents(spark, folder))
