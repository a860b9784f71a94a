"""Splits and bounded samples that depend on doc_id alone, so every run draws the same rows."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """The quarter of all documents that no model learns from: crc32 of the id's text, modulo 4, is 2."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def sample_limit(at_most: int, count: int) -> int:
    """Below which of 2**52 values a row's hash has to be for ``at_most`` of ``count`` rows to be drawn; never 0."""
    return math.ceil(min(1.0, at_most / max(1, count)) * (1 << 52))


def bounded_sample(rows: DataFrame, at_most: int, doc_id: str = "doc_id") -> DataFrame:
    """About ``at_most`` rows at random, or all if there are fewer; drawn without moving rows."""
    return rows.where(F.pmod(F.xxhash64(doc_id), F.lit(1 << 52)) < sample_limit(at_most, rows.count()))
