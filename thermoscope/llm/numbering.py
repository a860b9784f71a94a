"""Gapless numbers for each key, without bringing the rows of a key together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def numbered(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Add column ``name``: 0, 1, 2 .. within each value of ``key``, in no particular order.

    ``rows`` must be cut from its lineage (``checkpoint()``), since its partitions are read twice.
    Each partition numbers its own rows and adds how many rows of the key earlier partitions hold,
    so that a key with most of the rows is numbered by many tasks.
    """
    placed = rows.withColumns({"_part": F.spark_partition_id(), "_at": F.monotonically_increasing_id()})
    counts = placed.groupBy("_part", F.col(key).alias("_key")).agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy("_key").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(F.col("_part").alias("_of"), "_key", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("_part", key).orderBy("_at"))
    own = placed.withColumn("_within", within)
    same = (own["_part"] == offsets["_of"]) & own[key].eqNullSafe(offsets["_key"])
    return own.join(offsets, same).withColumn(name, F.col("_before") + F.col("_within") - 1).select(*rows.columns, name)
