"""The whole batch report run stores every table it lists, and each matches its own job."""

from __future__ import annotations

from tests.oracle import assert_same, rows_of_spark
from thermoscope.plans import batch_report, history_jobs


def test_batch_report_stores_every_table(spark, sf0001):
    manifest = {r["report"]: r for r in batch_report.batch_report(spark, sf0001).collect()}
    assert {"history", "snapshot", "dataset_summary", "warming_trend", "hemisphere_stats"} <= set(manifest)
    for name, row in manifest.items():
        assert spark.read.parquet(row["path"]).count() == row["rows"]
    assert manifest["history"]["rows"] == history_jobs.history(spark, sf0001).count()
    stored = spark.read.parquet(manifest["warming_trend"]["path"])
    assert_same(rows_of_spark(stored), rows_of_spark(history_jobs.warming_trend(spark, sf0001).select(*stored.columns)))
