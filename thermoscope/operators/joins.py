"""Joining a large table with a small derived one, whose size is known before the join is planned."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame

from thermoscope.storage import run_dir


def join_small(big: DataFrame, small: DataFrame, on, how: str = "left") -> DataFrame:
    """Join ``big`` with ``small``, which is stored in the session's shared folder first.

    So the bytes of ``small`` are known. Up to ``spark.sql.autoBroadcastJoinThreshold`` Spark
    broadcasts it and joins ``big`` where it is read, without a shuffle. Above that, it plans a
    shuffle join, and adaptive execution splits skewed keys.
    """
    spark, path = big.sparkSession, run_dir(big.sparkSession, "small_side")
    small.write.parquet(path)
    return big.join(spark.read.schema(small.schema).parquet(path), on=on, how=how)


def join_on_keys(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on ``keys``, which stay as single columns; nulls are equal."""
    other = right.withColumnsRenamed({k: f"_other_{k}" for k in keys})
    same = reduce(and_, [left[k].eqNullSafe(other[f"_other_{k}"]) for k in keys])
    return left.join(other, same).drop(*[f"_other_{k}" for k in keys])
