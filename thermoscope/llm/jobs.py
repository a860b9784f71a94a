"""Runnable jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoscope.llm import bpe, divergence, exact_dedup, jaccard, language, neighbours, packing, passages, quality, secrets, sharding, suffixes


def _documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def shard_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents on eight shards, and where each would be with a ninth."""
    return sharding.assign_shards(_documents(spark, source_dir), sharding.even_tree(8), new_shard=8)


def encode_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and decoded text."""
    return bpe.token_digests(_documents(spark, source_dir), bpe.tokenizer_text(bpe.word_tokenizer_path()))


def pack_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents as token pieces, packed into training sequences of 4096 tokens."""
    return packing.pack(_documents(spark, source_dir), bpe.tokenizer_text(bpe.word_tokenizer_path()))


def mark_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the row that stays of those with the same text."""
    return exact_dedup.find_copies(_documents(spark, source_dir)).drop("locator")


def identify_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The predicted language of every document."""
    docs = _documents(spark, source_dir)
    return language.predict(docs, language.learn(docs))


def score_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely every document is of good quality."""
    docs = _documents(spark, source_dir)
    return quality.score(docs, quality.learn(docs, spark.read.parquet(f"{source_dir}/labels.parquet")))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector by id, among all vectors."""
    return neighbours.nearest(spark.read.parquet(f"{source_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)


def link_near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to 90 percent or more."""
    return jaccard.groups(_documents(spark, source_dir), jaccard.Rule(words=3, percent=90))


def remove_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without passages of 20 words that occur earlier."""
    return passages.removal_digests(_documents(spark, source_dir), window=20)


def remove_repeated_bytes(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur more than once."""
    return suffixes.removal_digests(_documents(spark, source_dir), width=400)


def audit_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which words."""
    return divergence.audit(_documents(spark, source_dir))


def scan_for_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every document holds passwords, keys and other secrets."""
    return secrets.span_digests(secrets.find_secrets(_documents(spark, source_dir)))
