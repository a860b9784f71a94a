"""Runnable live-weather jobs: each takes a session and the folder holding the input tables.

The snapshot jobs decode the landed forecast responses, keep each location's latest
reading and score it against the station nearest in latitude; the served snapshot
queries read that stored table. The poll jobs read ``weather_polls``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermoscope.operators import live
from thermoscope.plans.history_jobs import served_history
from thermoscope.sources.tables import read_table, table_path
from thermoscope.storage import replace_copy, run_dir, stored_once


def watch_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The watch points, with a generated name where one is missing."""
    return live.watch_locations(read_table(spark, source_dir, "watch_points"))


def forecast_decode(spark: SparkSession, source_dir: str) -> DataFrame:
    """One current-weather reading per successful landed forecast response."""
    return live.forecast_readings(read_table(spark, source_dir, "forecast_payloads")).drop("fetched_at")


def snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scored latest reading per location (lazy)."""
    readings = live.forecast_readings(read_table(spark, source_dir, "forecast_payloads"))
    return live.score_snapshot(readings, served_history(spark, source_dir)).select(*live.SNAPSHOT_COLUMNS)


def store_snapshot(spark: SparkSession, source_dir: str, table: str = "snapshot") -> str:
    """Write the snapshot as unpartitioned Parquet, as a new copy of ``table``; returns the path."""
    path = f"{run_dir(spark, 'snapshot')}/snapshot"
    snapshot(spark, source_dir).write.parquet(path)
    return replace_copy(spark, table, source_dir, path)


def served_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored snapshot for the current input, built on first use and then reused."""
    inputs = [table_path(source_dir, name) for name in ("forecast_payloads", "station_months")]
    return spark.read.parquet(stored_once(spark, "snapshot", inputs, lambda: store_snapshot(spark, source_dir, "served_snapshot")))


def snapshot_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """The snapshot job: decode, score, store; returns the stored table."""
    return spark.read.parquet(store_snapshot(spark, source_dir)).select(*live.SNAPSHOT_COLUMNS)


def nearest_station(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every watch point with its nearest historical station by planar distance."""
    stations = live.stations_with_coordinates(served_history(spark, source_dir))
    return live.nearest_station(read_table(spark, source_dir, "watch_points"), stations)


def current_weather(spark: SparkSession, source_dir: str, text: str | None = None) -> DataFrame:
    """Snapshot rows, optionally for names containing a text."""
    return live.current_weather(served_snapshot(spark, source_dir), text)


def current_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshot rows anomalous against their matched station."""
    return live.current_anomalies(served_snapshot(spark, source_dir))


def live_hemisphere_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current conditions per hemisphere, equator kept."""
    return live.live_hemisphere_summary(served_snapshot(spark, source_dir))


def live_band_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current conditions per latitude band."""
    return live.live_band_summary(served_snapshot(spark, source_dir))


def current_by_hemisphere(spark: SparkSession, source_dir: str) -> DataFrame:
    """Served per-hemisphere current conditions, rounded, with anomaly counts."""
    return live.current_by_hemisphere(served_snapshot(spark, source_dir))


def current_by_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Served per-band current conditions, rounded."""
    return live.current_by_band(served_snapshot(spark, source_dir))


def list_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct location names in the snapshot."""
    return live.list_locations(served_snapshot(spark, source_dir))


def live_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readable snapshot report: matched city, temperatures, spread, z, status."""
    return live.live_report(served_snapshot(spark, source_dir))


def _busiest(spark: SparkSession, source_dir: str) -> str:
    """Name of the most-polled location, the default subject of the trailing queries; '' without polls."""
    top = live.busiest_location(read_table(spark, source_dir, "weather_polls")).first()
    return top["location_name"] if top else ""


def trailing_stats(spark: SparkSession, source_dir: str, location: str | None = None, hours: int = 24,
                   as_of: str = "2026-02-01T00:00:00Z") -> DataFrame:
    """Rounded statistics of one location's polls over the trailing hours (busiest location by default)."""
    location = location or _busiest(spark, source_dir)
    return live.trailing_stats(read_table(spark, source_dir, "weather_polls"), location, hours, as_of)


def trailing_series(spark: SparkSession, source_dir: str, location: str | None = None, hours: int = 24,
                    as_of: str = "2026-02-01T00:00:00Z") -> DataFrame:
    """One location's polls over the trailing hours, in time order."""
    location = location or _busiest(spark, source_dir)
    return live.trailing_series(read_table(spark, source_dir, "weather_polls"), location, hours, as_of)


def scored_polls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every poll scored against its nearest station, in batch (the stream's result, lazily)."""
    stations = live.stations_with_coordinates(served_history(spark, source_dir))
    return live.score_polls(read_table(spark, source_dir, "weather_polls"), stations)


def forecast_outlook(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every step of each point's latest forecast, scored against the nearest station's same calendar month."""
    stations, months = store_baselines(spark, source_dir)
    return live.forecast_outlook(read_table(spark, source_dir, "forecast_payloads"), stations, months)


def forecast_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far temperature forecasts were off, by how many hours ahead they looked."""
    return live.forecast_accuracy(read_table(spark, source_dir, "forecast_payloads"), read_table(spark, source_dir, "weather_polls"))


def store_baselines(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """The stations that readings are matched with, and their statistics per calendar month; stored once per input."""
    def build() -> str:
        path = run_dir(spark, "baselines")
        live.stations_with_coordinates(served_history(spark, source_dir)).write.parquet(f"{path}/stations")
        live.month_baseline(read_table(spark, source_dir, "station_months")).write.parquet(f"{path}/months")
        return replace_copy(spark, "baselines", source_dir, path)

    path = stored_once(spark, "baselines", [table_path(source_dir, "station_months")], build)
    return spark.read.parquet(f"{path}/stations"), spark.read.parquet(f"{path}/months")
