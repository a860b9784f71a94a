"""The whole batch report run, as the nightly job runs it.

1. Build the scored history from the raw monthly table and store it (by ``Country``).
2. Compute every report table from the *stored* history — one scan of a compact
   columnar table per report instead of re-deriving history from the raw text — and
   store each under the run folder.
3. Decode the landed forecast responses, score the live snapshot and store it.

The result is a manifest with one row per stored table: its name, row count and path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from thermoscope.operators import history as h
from thermoscope.operators import live, reports, trends
from thermoscope.plans.history_jobs import store_history
from thermoscope.sources.tables import read_table
from thermoscope.storage import run_dir

MANIFEST_SCHEMA = T.StructType([
    T.StructField("report", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("path", T.StringType()),
])


def report_tables(history: DataFrame) -> dict[str, DataFrame]:
    """The report's tables, each a lazy function of the stored history."""
    trend = trends.warming_trend(history)
    return {
        "dataset_summary": reports.dataset_summary(history),
        "anomaly_distribution": reports.anomaly_distribution(history),
        "hottest_years": reports.hottest_years(history),
        "coldest_years": reports.coldest_years(history),
        "warming_trend": trend,
        "warming_by_band": trends.warming_by_band(trend),
        "warming_top": trends.warming_top(trend, 10),
        "slowest_warming": trends.slowest_warming(trend),
        "hemisphere_stats": reports.hemisphere_stats(history),
        "hemisphere_anomalies": reports.hemisphere_anomalies(history),
        "hemisphere_warming": trends.hemisphere_warming(history),
    }


def batch_report(spark: SparkSession, source_dir: str) -> DataFrame:
    base = run_dir(spark, "batch_report")
    history_path = store_history(spark, source_dir, f"{base}/history")
    stored = h.read_history(spark, history_path)
    manifest = [("history", stored.count(), history_path)]
    for name, table in report_tables(stored).items():
        path = f"{base}/reports/{name}"
        table.write.mode("overwrite").parquet(path)
        manifest.append((name, spark.read.parquet(path).count(), path))
    readings = live.forecast_readings(read_table(spark, source_dir, "forecast_payloads"))
    snapshot_path = f"{base}/snapshot"
    live.score_snapshot(readings, stored).select(*live.SNAPSHOT_COLUMNS).write.mode("overwrite").parquet(snapshot_path)
    manifest.append(("snapshot", spark.read.parquet(snapshot_path).count(), snapshot_path))
    return spark.createDataFrame(manifest, MANIFEST_SCHEMA)
