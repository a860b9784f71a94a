"""Runnable history jobs: each takes a session and the folder holding the input tables.

:func:`history_build` is the batch job: it derives the scored history from the raw
``station_months`` export and stores it partitioned by ``Country``. The served
queries read the stored table, as the service does in production: :func:`served_history`
builds it once per input snapshot (the input files' sizes and modification times)
under the session's shared folder and reuses it while the input is unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermoscope.operators import history as h
from thermoscope.operators import monthly, reports, trends
from thermoscope.sources.tables import read_station_months_csv, read_table, table_path
from thermoscope.storage import replace_copy, run_dir, stored_once


def history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scored station-years built from the raw monthly table (lazy)."""
    return h.build_history(read_table(spark, source_dir, "station_months"))


def store_history(spark: SparkSession, source_dir: str, path: str | None = None) -> str:
    """Build history and write it partitioned by ``Country``; returns the path."""
    own = path is None
    path = path or f"{run_dir(spark, 'history')}/history"
    h.write_history(history(spark, source_dir), path)
    return replace_copy(spark, "history", source_dir, path) if own else path


def served_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored history for the current input, built on first use and then reused."""
    def build() -> str:
        path = f"{run_dir(spark, 'served_history')}/history"
        return replace_copy(spark, "served_history", source_dir, store_history(spark, source_dir, path))

    return h.read_history(spark, stored_once(spark, "history", [table_path(source_dir, "station_months")], build))


def history_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """The batch job: clean, roll up, score, store; returns the stored table."""
    return h.read_history(spark, store_history(spark, source_dir))


def history_build_from_csv(spark: SparkSession, csv_path: str, output: str) -> DataFrame:
    """The batch job over the raw headed CSV export (files, folder or glob); stores at ``output``."""
    h.write_history(h.build_history(read_station_months_csv(spark, csv_path)), output)
    return h.read_history(spark, output)


def station_baseline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per station: mean and sample spread of its yearly temperatures (single-year stations left out)."""
    return h.station_baseline(served_history(spark, source_dir))


def monthly_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every valid monthly reading scored against its city's history for the same calendar month."""
    return monthly.monthly_anomalies(read_table(spark, source_dir, "station_months"))


def anomaly_year_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per city-year: how many months were anomalous, hot and cold counts, z range."""
    return monthly.anomaly_year_summary(monthly_anomalies(spark, source_dir))


def dataset_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row: history records, distinct (City, Country) pairs, distinct years, records per city."""
    return reports.dataset_summary(served_history(spark, source_dir))


def anomaly_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Station-years per anomaly label."""
    return reports.anomaly_distribution(served_history(spark, source_dir))


def hottest_years(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten hot anomalies with the highest z-score."""
    return reports.hottest_years(served_history(spark, source_dir))


def coldest_years(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten cold anomalies with the lowest z-score."""
    return reports.coldest_years(served_history(spark, source_dir))


def top_anomalies(spark: SparkSession, source_dir: str, label: str | None = None, limit: int = 100) -> DataFrame:
    """The most extreme anomalies (largest |z|), optionally of one label."""
    return reports.top_anomalies(served_history(spark, source_dir), label, limit)


def city_stats(spark: SparkSession, source_dir: str, city: str | None = None) -> DataFrame:
    """Per (City, Country): records, rounded temperature range, year range, anomalies, overall total."""
    return reports.city_stats(served_history(spark, source_dir), city)


def history_lookup(spark: SparkSession, source_dir: str, city: str | None = None, limit: int = 100) -> DataFrame:
    """History rows, optionally of one city, newest years first."""
    return reports.history_lookup(served_history(spark, source_dir), city, limit)


def history_by_year(spark: SparkSession, source_dir: str, year: int = 2000, limit: int = 1000) -> DataFrame:
    """History rows of one year, ordered by city."""
    return reports.history_by_year(served_history(spark, source_dir), year, limit)


def history_by_country(spark: SparkSession, source_dir: str, country: str = "Kaldora",
                       limit: int = 1000) -> DataFrame:
    """Served rows of one country from the stored table: only that partition is read."""
    return reports.history_by_country(served_history(spark, source_dir), country, limit)


def list_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct city names in the stored history."""
    return reports.list_cities(served_history(spark, source_dir))


def list_years(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct years in the stored history."""
    return reports.list_years(served_history(spark, source_dir))


def list_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct country names in the stored history."""
    return reports.list_countries(served_history(spark, source_dir))


def search_cities(spark: SparkSession, source_dir: str, text: str = "val", limit: int = 50) -> DataFrame:
    """(City, Country) pairs whose name contains the text, ignoring case."""
    return reports.search_cities(served_history(spark, source_dir), text, limit)


def latest_year(spark: SparkSession, source_dir: str, limit: int = 100) -> DataFrame:
    """History rows of the latest year present, ordered by city."""
    return reports.latest_year(served_history(spark, source_dir), limit)


def recent_years(spark: SparkSession, source_dir: str, years: int = 5, limit: int = 500) -> DataFrame:
    """History rows of the last N years, newest first."""
    return reports.recent_years(served_history(spark, source_dir), years, limit)


def recent_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per year of the last ten: cities, rounded temperatures, anomaly counts."""
    return reports.recent_summary(served_history(spark, source_dir))


def recent_anomalies(spark: SparkSession, source_dir: str, years: int = 5, limit: int = 50) -> DataFrame:
    """The most extreme anomalies of the last N years."""
    return reports.recent_anomalies(served_history(spark, source_dir), years, limit)


def hemisphere_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per hemisphere (equator excluded): mean and spread of yearly temperatures, records, cities."""
    return reports.hemisphere_stats(served_history(spark, source_dir))


def hemisphere_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Station-years per hemisphere and anomaly label."""
    return reports.hemisphere_anomalies(served_history(spark, source_dir))


def hemisphere_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Served hemisphere table: rounded mean and spread, city names, records, anomalies."""
    return reports.hemisphere_comparison(served_history(spark, source_dir))


def band_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per latitude band: rounded mean, min and max, city names, records."""
    return reports.band_stats(served_history(spark, source_dir))


def warming_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Warming rate per decade for each city and latitude with at least 30 years, with its band."""
    return trends.warming_trend(served_history(spark, source_dir))


def warming_by_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean warming rate and city count per latitude band."""
    return trends.warming_by_band(warming_trend(spark, source_dir))


def warming_top(spark: SparkSession, source_dir: str, limit: int = 20) -> DataFrame:
    """The fastest-warming city trends (rate rounded to 4 places)."""
    return trends.warming_top(warming_trend(spark, source_dir), limit)


def cooling_top(spark: SparkSession, source_dir: str, limit: int = 20) -> DataFrame:
    """The fastest-cooling city trends (negative rounded rates)."""
    return trends.cooling_top(warming_trend(spark, source_dir), limit)


def slowest_warming(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten lowest warming rates, cooling or not."""
    return trends.slowest_warming(warming_trend(spark, source_dir))


def hemisphere_warming(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean city warming rate per hemisphere, stations of a city pooled."""
    return trends.hemisphere_warming(served_history(spark, source_dir))


def period_comparison(spark: SparkSession, source_dir: str, city: str | None = None) -> DataFrame:
    """Each city's last 20 years against its earlier years: bounds, rounded statistics, change."""
    return trends.period_comparison(served_history(spark, source_dir), city)


def global_temperature_curve(spark: SparkSession, source_dir: str, base_years: tuple[int, int] = (1951, 1980),
                             cell: float = 5.0) -> DataFrame:
    """How far each year's global temperature departs from normal, regions weighted by area."""
    return trends.global_curve(served_history(spark, source_dir), base_years, cell)


def history_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per country: dropped, repeated and contradictory input of the history build."""
    return h.quality_report(read_table(spark, source_dir, "station_months"))
