"""From raw documents to packed training sequences, one stage after another.

Each stage takes the documents that the one before it kept, written as Parquet and read again.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermoscope.llm import stages
from thermoscope.storage import run_dir

STAGES = [
    ("language_id", stages.drop_undetermined),
    ("exact_dedup", stages.drop_copies),
    ("ngram_jaccard_join", stages.drop_near_copies),
    ("substring_dedup", stages.cut_repeated_passages),
    ("best_fit_packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents`` in ``sf_dir``; returns the packed pieces."""
    folder = run_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
