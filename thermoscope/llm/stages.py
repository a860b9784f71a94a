"""Stages of the corpus pipeline: each takes (spark, docs, source_dir) and returns what it keeps.

``docs`` is read from Parquet. All columns of a kept document go on, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoscope.llm import bpe, exact_dedup, jaccard, language, packing, passages


def drop_undetermined(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents in a language that can be told; null texts and texts without a letter go."""
    return language.keep_identified(docs, language.learn(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each text, letter case aside."""
    return exact_dedup.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles agree to 80 percent or more."""
    return jaccard.without_near_copies(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, without passages of 50 words that an earlier one has; n_chars follows the text."""
    cut = passages.without_repeats(docs, window=50)
    return cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents' token pieces in training sequences."""
    return packing.pack(docs, bpe.tokenizer_text(bpe.word_tokenizer_path()))
