"""Exact quantiles of groups of any size.

Spark's ``percentile`` holds all different values of a group in one task. Here, values are first
counted in ranges. The wanted ranks lie in one or two ranges of each group, and only those ranges'
values are looked at further.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermoscope.operators.joins import join_on_keys

# Ranges per e-fold of a value: neighbours differ by a fifth of a percent.
RANGES = 512


def exact_quantile(rows: DataFrame, keys: list[str], value: str, q: float) -> DataFrame:
    """The ``q``-quantile of the non-null ``value`` per group, between two ranks linearly interpolated.

    Returns the keys and ``quantile``. Null keys form groups of their own.
    """
    x = F.col(value)
    spread = F.floor(F.signum(x) * F.log1p(F.abs(x)) * RANGES)  # never falls as x grows
    values = rows.where(x.isNotNull()).select(*keys, x.alias("_x"), spread.alias("_range"))
    upto = Window.partitionBy(*keys).orderBy("_range")
    ranges = values.groupBy(*keys, "_range").agg(F.count(F.lit(1)).alias("_n"))
    ranges = ranges.select(*keys, "_range", (F.sum("_n").over(upto) - F.col("_n")).alias("_before"), "_n",
                           F.sum("_n").over(Window.partitionBy(*keys)).alias("_all"))
    place = F.lit(q) * (F.col("_all") - 1)
    wanted = ranges.where((F.col("_before") <= F.ceil(place)) & (F.col("_before") + F.col("_n") > F.floor(place)))
    own = (join_on_keys(values, wanted.select(*keys, "_range", "_before", place.alias("_place")), [*keys, "_range"])
           .groupBy(*keys, "_range", "_before", "_place", "_x").agg(F.count(F.lit(1)).alias("_n")))
    within = Window.partitionBy(*keys, "_range").orderBy("_x")
    last = F.col("_before") + F.sum("_n").over(within)  # one past the last rank of the value
    ranked = own.select(*keys, "_x", "_place", (last - F.col("_n")).alias("_from"), last.alias("_to"))

    def at(rank):
        return F.max(F.when((F.col("_from") <= rank) & (F.col("_to") > rank), F.col("_x")))

    low, high = F.floor("_place"), F.ceil("_place")
    ends = ranked.groupBy(*keys).agg(at(low).alias("_low"), at(high).alias("_high"), F.max("_place").alias("_place"))
    part = F.col("_place") - F.floor("_place")
    return ends.select(*keys, (F.col("_low") + part * (F.col("_high") - F.col("_low"))).alias("quantile"))
