"""Reports and served queries over the scored history table.

Each function takes a history DataFrame (built lazily or read from storage) and
returns a DataFrame; the caller picks the action. Top-k queries sort on a total
order (the ranking value, then the row's key columns) so the limit is deterministic;
Spark plans ``orderBy().limit()`` as a per-partition top-k merged once.
Scalars such as the latest year are scalar subqueries, evaluated once and
inlined, never collected into the driver program.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoscope.functions.columns import COLD, HOT, hemisphere, latitude_band, round_half_away

ROW_ORDER = ["City", "Country", "latitude_numeric", "longitude_numeric"]
EXTREME_COLUMNS = ["year", "City", "Country", "temperature", "historical_mean_temperature",
                   "historical_stddev_temperature", "temperature_zscore"]


def _asc(names: list[str]) -> list[Column]:
    return [F.col(n).asc_nulls_last() for n in names]


def _check_limit(limit: int, high: int) -> int:
    if not 1 <= limit <= high:
        raise ValueError(f"limit must be between 1 and {high}, got {limit}")
    return limit


def _latest_year(history: DataFrame) -> Column:
    return history.agg(F.max("year")).scalar()


def dataset_summary(history: DataFrame) -> DataFrame:
    """One row: records, distinct (City, Country) pairs (nulls count), distinct years, records per city."""
    return (
        history.agg(
            F.count(F.lit(1)).alias("total_records"),
            F.count_distinct(F.struct("City", "Country")).alias("num_cities"),
            F.count_distinct("year").alias("num_years"),
        )
        .withColumn("records_per_city", F.try_divide(F.col("total_records").cast("double"), F.col("num_cities")))
    )


def anomaly_distribution(history: DataFrame) -> DataFrame:
    """Rows per anomaly label, largest first."""
    return history.groupBy("anomaly_status").count().orderBy(F.desc("count"), "anomaly_status")


def hottest_years(history: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` hot anomalies with the highest z-score."""
    return (
        history.where(F.col("anomaly_status") == HOT)
        .orderBy(F.col("temperature_zscore").desc(), *_asc(ROW_ORDER + ["year"]))
        .limit(n).select(*EXTREME_COLUMNS)
    )


def coldest_years(history: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` cold anomalies with the lowest z-score."""
    return (
        history.where(F.col("anomaly_status") == COLD)
        .orderBy(F.col("temperature_zscore").asc(), *_asc(ROW_ORDER + ["year"]))
        .limit(n).select(*EXTREME_COLUMNS)
    )


def top_anomalies(history: DataFrame, label: str | None = None, limit: int = 100) -> DataFrame:
    """Anomalous rows, optionally of one label, largest ``|z|`` first."""
    _check_limit(limit, 1000)
    rows = history.where("is_anomaly")
    if label is not None:
        rows = rows.where(F.col("anomaly_status") == label)
    return rows.orderBy(
        F.abs("temperature_zscore").desc(),
        *_asc(["City", "Country", "year", "latitude_numeric", "longitude_numeric"]),
    ).limit(limit)


def city_stats(history: DataFrame, city: str | None = None) -> DataFrame:
    """Per (City, Country): counts, rounded temperature range, year range, anomalies, overall total."""
    rows = history if city is None else history.where(F.col("City") == city)
    total = rows.agg(F.count(F.lit(1))).scalar()
    return (
        rows.groupBy("City", "Country")
        .agg(
            F.count(F.lit(1)).alias("count"),
            round_half_away(F.avg("temperature"), 2).alias("temp_avg"),
            round_half_away(F.min("temperature"), 2).alias("temp_min"),
            round_half_away(F.max("temperature"), 2).alias("temp_max"),
            F.min("year").alias("year_min"),
            F.max("year").alias("year_max"),
            F.count_if("is_anomaly").alias("anomaly_count"),
        )
        .withColumn("total_records", total)
    )


def list_cities(history: DataFrame) -> DataFrame:
    return history.select("City").distinct().orderBy(F.col("City").asc_nulls_last())


def list_years(history: DataFrame) -> DataFrame:
    return history.select("year").distinct().orderBy("year")


def list_countries(history: DataFrame) -> DataFrame:
    return history.select("Country").distinct().orderBy(F.col("Country").asc_nulls_last())


def search_cities(history: DataFrame, text: str, limit: int = 50) -> DataFrame:
    """Distinct (City, Country) whose lower-cased City contains ``text`` lower-cased, literally."""
    if text is None or len(text) < 2:
        raise ValueError("search text needs at least 2 characters")
    _check_limit(limit, 200)
    return (
        history.where(F.lower("City").contains(F.lower(F.lit(text))))
        .select("City", "Country").distinct()
        .orderBy(*_asc(["City", "Country"])).limit(limit)
    )


def history_lookup(history: DataFrame, city: str | None = None, limit: int = 100) -> DataFrame:
    """History rows, optionally of one exact city, newest years first."""
    _check_limit(limit, 1000)
    rows = history if city is None else history.where(F.col("City") == city)
    return rows.orderBy(F.col("year").desc(), *_asc(ROW_ORDER)).limit(limit)


def history_by_year(history: DataFrame, year: int, limit: int = 1000) -> DataFrame:
    """History rows of one year, ordered by city."""
    _check_limit(limit, 5000)
    return history.where(F.col("year") == year).orderBy(*_asc(ROW_ORDER)).limit(limit)


def history_by_country(history: DataFrame, country: str, limit: int = 1000) -> DataFrame:
    """History rows of one country, newest years first.

    On stored history the ``Country`` filter prunes to that one partition folder.
    """
    _check_limit(limit, 5000)
    return history.where(F.col("Country") == country).orderBy(F.col("year").desc(), *_asc(ROW_ORDER)).limit(limit)


def latest_year(history: DataFrame, limit: int = 100) -> DataFrame:
    """Rows of the latest year present, ordered by city."""
    _check_limit(limit, 1000)
    return (history.where(F.col("year") == _latest_year(history))
            .orderBy(*_asc(ROW_ORDER)).limit(limit))


def recent_years(history: DataFrame, years: int = 5, limit: int = 500) -> DataFrame:
    """Rows of the last ``years`` years (anchored on the data), newest first."""
    if not 1 <= years <= 20:
        raise ValueError("years must be between 1 and 20")
    _check_limit(limit, 2000)
    start = _latest_year(history) - (years - 1)
    return (history.where(F.col("year") >= start)
            .orderBy(F.col("year").desc(), *_asc(ROW_ORDER)).limit(limit))


def recent_summary(history: DataFrame, years: int = 10) -> DataFrame:
    """Per year of the last ``years``: cities, rounded temperatures and anomaly counts, newest first."""
    start = _latest_year(history) - (years - 1)
    return (
        history.where(F.col("year") >= start)
        .groupBy("year")
        .agg(
            F.count_distinct("City").alias("num_cities"),
            round_half_away(F.avg("temperature"), 2).alias("global_avg_temp"),
            round_half_away(F.min("temperature"), 2).alias("min_temp"),
            round_half_away(F.max("temperature"), 2).alias("max_temp"),
            F.count_if("is_anomaly").alias("anomaly_count"),
            F.count_if(F.col("anomaly_status") == HOT).alias("hot_anomalies"),
            F.count_if(F.col("anomaly_status") == COLD).alias("cold_anomalies"),
        )
        .orderBy(F.col("year").desc())
    )


def recent_anomalies(history: DataFrame, years: int = 5, limit: int = 50) -> DataFrame:
    """Largest ``|z|`` anomalies of the last ``years``; the latest year is taken over all rows."""
    if not 1 <= years <= 20:
        raise ValueError("years must be between 1 and 20")
    _check_limit(limit, 200)
    start = _latest_year(history) - (years - 1)
    return (
        history.where(F.col("is_anomaly") & (F.col("year") >= start))
        .orderBy(F.abs("temperature_zscore").desc(),
                 *_asc(["City", "Country", "year", "latitude_numeric", "longitude_numeric"]))
        .limit(limit)
    )


def _by_hemisphere(history: DataFrame) -> DataFrame:
    """History rows off the equator, with their hemisphere."""
    lat = F.col("latitude_numeric")
    return history.where(lat.isNotNull() & (lat != 0)).withColumn("hemisphere", hemisphere(lat))


def hemisphere_stats(history: DataFrame) -> DataFrame:
    """Per hemisphere: mean and spread of yearly temperatures, records, (City, Country) pairs."""
    return (
        _by_hemisphere(history).groupBy("hemisphere")
        .agg(
            F.avg("temperature").alias("avg_temperature"),
            F.stddev_samp("temperature").alias("stddev_temperature"),
            F.count(F.lit(1)).alias("total_records"),
            F.count_distinct("City", "Country").alias("num_cities"),
        )
    )


def hemisphere_anomalies(history: DataFrame) -> DataFrame:
    """Rows per hemisphere and anomaly label, ``Normal`` included."""
    return _by_hemisphere(history).groupBy("hemisphere", "anomaly_status").count()


def hemisphere_comparison(history: DataFrame) -> DataFrame:
    """Served hemisphere table: rounded mean and spread, distinct city names, records, anomalies."""
    return (
        _by_hemisphere(history).groupBy("hemisphere")
        .agg(
            round_half_away(F.avg("temperature"), 2).alias("avg_temp"),
            round_half_away(F.stddev_samp("temperature"), 2).alias("stddev_temp"),
            F.count_distinct("City").alias("num_cities"),
            F.count(F.lit(1)).alias("total_records"),
            F.count_if("is_anomaly").alias("anomaly_count"),
        )
    )


def band_stats(history: DataFrame) -> DataFrame:
    """Per latitude band (null included): rounded mean, min, max, distinct city names, records."""
    return (
        history.withColumn("latitude_band", latitude_band("latitude_numeric"))
        .groupBy("latitude_band")
        .agg(
            round_half_away(F.avg("temperature"), 2).alias("avg_temp"),
            round_half_away(F.min("temperature"), 2).alias("min_temp"),
            round_half_away(F.max("temperature"), 2).alias("max_temp"),
            F.count_distinct("City").alias("num_cities"),
            F.count(F.lit(1)).alias("total_records"),
        )
        .orderBy(F.col("latitude_band").asc_nulls_last())
    )
