"""Bounded runs of the streaming jobs over the landed input tables.

Each job starts its streaming query over ``<source_dir>/<table>.parquet`` with an
``availableNow`` trigger (process everything that has landed, then stop), waits for
it, and returns the sink table. In production the same ``start_*`` functions run
with a processing-time trigger and never stop. Checkpoints and sinks live in a fresh
folder under the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoscope.functions.columns import utc_date
from thermoscope.operators import live, logs
from thermoscope.plans.live_jobs import store_baselines
from thermoscope.plans.log_jobs import records
from thermoscope.sources.tables import table_path
from thermoscope.storage import replace_copy, run_dir, stored_once
from thermoscope.streaming import history as history_stream
from thermoscope.streaming import live as live_stream
from thermoscope.streaming import logs as log_stream

BOUNDED = {"availableNow": True}


def source_glob(source_dir: str, table: str) -> str:
    """A path pattern matching exactly the landed file of ``table``."""
    return f"{source_dir.rstrip('/')}/{table[:-1]}[{table[-1]}].parquet"


def _await(queries) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def run_live_scoring(spark: SparkSession, source_dir: str, table: str = "live_history", by_month: bool = False) -> str:
    """Score every landed poll, as a new copy of ``table``; returns the run folder (``live_history``, ``batch_counts``)."""
    base = run_dir(spark, "live")
    stations, months = store_baselines(spark, source_dir)
    q = live_stream.start_live_scoring(
        spark, source_glob(source_dir, "weather_polls"), stations, f"{base}/live_history",
        f"{base}/checkpoint", counts_output=f"{base}/batch_counts", trigger=BOUNDED, months=months if by_month else None)
    _await([q])
    return replace_copy(spark, table, source_dir, base)


def live_scoring_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every poll scored against its nearest station, as the stream stores it."""
    return live_stream.read_live_history(spark, f"{run_live_scoring(spark, source_dir)}/live_history")


def live_monthly_scoring(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every poll scored against its nearest station's same calendar month, as the stream stores it."""
    base = run_live_scoring(spark, source_dir, "live_monthly", by_month=True)
    return live_stream.read_live_history(spark, f"{base}/live_history", live_stream.MONTHLY_SCHEMA)


def served_live(spark: SparkSession, source_dir: str) -> str:
    """The run folder of the live history of the current input; the stream runs on first use."""
    inputs = [table_path(source_dir, name) for name in ("weather_polls", "station_months")]
    return stored_once(spark, "live", inputs, lambda: run_live_scoring(spark, source_dir, "served_live"))


def live_history_compaction(spark: SparkSession, source_dir: str) -> DataFrame:
    """The live history after its small files were merged into few per country."""
    path = f"{run_live_scoring(spark, source_dir, 'live_compacted')}/live_history"
    live_stream.compact_live_history(spark, path)
    return live_stream.read_live_history(spark, path)


def stream_batch_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many polls each micro-batch scored, and how many of them were anomalous."""
    counts = spark.read.schema(live_stream.COUNTS_SCHEMA).parquet(f"{served_live(spark, source_dir)}/batch_counts")
    return counts.select("batch_id", "scored", "anomalous")


def live_history_lookup(spark: SparkSession, source_dir: str, text: str | None = None,
                        limit: int = 100) -> DataFrame:
    """The newest scored polls of the stored live history, optionally for names containing a text."""
    stored = live_stream.read_live_history(spark, f"{served_live(spark, source_dir)}/live_history")
    return live.live_history_lookup(stored, text, limit)


def live_daily_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """One weather record per place and day, over polls in any order and however late."""
    base = run_dir(spark, "daily")
    _await([live_stream.start_daily_weather(spark, source_glob(source_dir, "weather_polls"), f"{base}/days",
                                            f"{base}/checkpoint", trigger=BOUNDED)])
    return live_stream.read_daily_weather(spark, f"{base}/days")


def forecast_polls(spark: SparkSession, source_dir: str) -> DataFrame:
    base = run_dir(spark, "forecast_polls")
    qs = live_stream.start_forecast_polls(
        spark, source_glob(source_dir, "forecast_payloads"), f"{base}/polls", f"{base}/rejected",
        f"{base}/checkpoint", trigger=BOUNDED)
    _await(qs)
    return spark.read.parquet(f"{base}/polls")


def _late_records(spark: SparkSession, source_dir: str, watermark: str | None) -> DataFrame:
    """Stored records that can lie in windows the watermark has not closed: those from the day before it on."""
    stored = records(spark, source_dir)
    if watermark is None:
        return stored
    return stored.where(F.col("date") >= F.date_sub(utc_date(F.lit(watermark).cast("timestamp")), 1))


def log_counts_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    base = run_dir(spark, "log_counts")
    q = log_stream.start_log_counts(spark, source_glob(source_dir, "service_logs"), f"{base}/counts",
                                    f"{base}/checkpoint", trigger=BOUNDED)
    _await([q])
    emitted = spark.read.parquet(f"{base}/counts")
    watermark = log_stream.final_watermark(q)
    tail = logs.log_counts(_late_records(spark, source_dir, watermark), "5 minutes", "level")
    return log_stream.close_open_windows(emitted, tail, watermark)


def log_alerts_stream(spark: SparkSession, source_dir: str, error_ratio_threshold: float = 0.05,
                      critical_min: int = 1, traffic_per_minute: float = 100.0) -> DataFrame:
    base = run_dir(spark, "log_alerts")
    qs = log_stream.start_log_alerts(spark, source_glob(source_dir, "service_logs"), f"{base}/alerts",
                                     f"{base}/checkpoint", trigger=BOUNDED, error_ratio_threshold=error_ratio_threshold,
                                     critical_min=critical_min, traffic_per_minute=traffic_per_minute)
    _await(qs)
    five, one = (log_stream.close_open_windows(
        spark.read.parquet(f"{base}/alerts/{name}"),
        logs.alerts(_late_records(spark, source_dir, watermark), error_ratio_threshold, critical_min, traffic_per_minute).where(rules),
        watermark) for name, rules, watermark in (("five_minute", "rule != 'traffic'", log_stream.final_watermark(qs[0])),
                                                  ("one_minute", "rule = 'traffic'", log_stream.final_watermark(qs[1]))))
    return five.unionByName(one)


def live_anomaly_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """When unusual weather began at each place, how extreme it got and when it ended."""
    base = run_dir(spark, "episodes")
    stations, months = store_baselines(spark, source_dir)
    _await([live_stream.start_anomaly_episodes(spark, source_glob(source_dir, "weather_polls"), stations, months,
                                               f"{base}/live", f"{base}/checkpoint", trigger=BOUNDED)])
    return live_stream.read_anomaly_episodes(spark, f"{base}/live")


def history_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored history after every landed delivery of monthly temperatures was taken in."""
    base = run_dir(spark, "history_refresh")
    _await([history_stream.start_history_refresh(spark, source_glob(source_dir, "station_months"), f"{base}/live",
                                                 f"{base}/checkpoint", trigger=BOUNDED)])
    return history_stream.read_refreshed_history(spark, f"{base}/live")
