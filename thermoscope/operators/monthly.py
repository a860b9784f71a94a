"""Monthly anomalies: each valid month against the same city's calendar-month history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoscope.functions.columns import COLD, HOT, score_columns
from thermoscope.operators.history import clean_monthly
from thermoscope.operators.joins import join_small

MONTH_KEYS = ["City", "Country", "month"]


def monthly_anomalies(monthly: DataFrame, threshold: float = 2.0) -> DataFrame:
    """One row per valid monthly reading (repeats kept), scored by city and calendar month.

    ``month_mean`` and ``month_stddev`` are the mean and sample stddev over the valid
    rows of the same non-null ``(City, Country)`` and calendar month; both are null for
    a null key or a one-row group. The statistics are a map-side combined aggregate
    (one row per city and month), stored and broadcast when their size is proven
    small, so the monthly rows are scored where they are read and a large city never
    lands whole in one task.
    """
    clean = clean_monthly(monthly)
    stats = (
        clean.where(F.col("City").isNotNull() & F.col("Country").isNotNull())
        .groupBy(*MONTH_KEYS)
        .agg(F.count(F.lit(1)).alias("_n"),
             F.avg("AverageTemperature").alias("_mean"),
             F.stddev_samp("AverageTemperature").alias("month_stddev"))
        .select(*MONTH_KEYS, F.when(F.col("_n") > 1, F.col("_mean")).alias("month_mean"), "month_stddev")
    )
    return (
        join_small(clean, stats, on=MONTH_KEYS, how="left")
        .select(
            "year", "month", "City", "Country", "AverageTemperature", "month_mean", "month_stddev",
            *score_columns("AverageTemperature", "month_mean", "month_stddev", threshold),
        )
    )


def anomaly_year_summary(scored_months: DataFrame) -> DataFrame:
    """Per (year, City, Country) over anomalous months: counts, mean and z range."""
    return (
        scored_months.where("is_anomaly")
        .groupBy("year", "City", "Country")
        .agg(
            F.count(F.lit(1)).alias("anomaly_count"),
            F.avg("AverageTemperature").alias("avg_temperature"),
            F.max("temperature_zscore").alias("max_zscore"),
            F.min("temperature_zscore").alias("min_zscore"),
            F.count_if(F.col("anomaly_status") == HOT).alias("hot_months"),
            F.count_if(F.col("anomaly_status") == COLD).alias("cold_months"),
        )
    )
