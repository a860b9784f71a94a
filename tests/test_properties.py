"""Invariants of the scoring and trend operators on the real tables."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tests.oracle import assert_same, rows_of_spark
from thermoscope.operators import history
from thermoscope.sources.tables import read_table


def test_city_zscores_have_mean_zero_and_unit_spread(spark, sf001):
    hist = history.build_history(read_table(spark, sf001, "station_months"))
    stats = (hist.where(F.col("temperature_zscore").isNotNull())
             .groupBy("City", "Country")
             .agg(F.avg("temperature_zscore").alias("m"), F.stddev_samp("temperature_zscore").alias("s"),
                  F.count(F.lit(1)).alias("n"))
             .where("n > 1").collect())
    assert stats
    for r in stats:
        assert abs(r["m"]) < 1e-9 and math.isclose(r["s"], 1.0, rel_tol=1e-9)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    monthly = read_table(spark, sf001, "station_months")
    one = history.build_history(monthly.coalesce(1))
    many = history.build_history(monthly.repartition(13))
    assert_same(rows_of_spark(one), rows_of_spark(many))
