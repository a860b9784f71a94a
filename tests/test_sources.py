"""Readers and writers: CSV export round trip, stored tables, join fallbacks."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, rows_of_spark
from thermoscope.operators import history, nearest
from thermoscope.operators.joins import join_small
from thermoscope.sources.tables import read_station_months_csv, read_table


def test_csv_export_builds_the_same_history(spark, sf0001, tmp_path):
    monthly = read_table(spark, sf0001, "station_months")
    folder = str(tmp_path / "export")
    (monthly.write.option("header", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(folder))
    from_csv = read_station_months_csv(spark, folder)
    assert from_csv.count() == monthly.count()
    assert_same(rows_of_spark(history.build_history(from_csv)), rows_of_spark(history.build_history(monthly)))


def test_stored_history_round_trips(spark, sf0001, tmp_path):
    built = history.build_history(read_table(spark, sf0001, "station_months"))
    path = str(tmp_path / "history")
    history.write_history(built, path)
    stored = history.read_history(spark, path)
    assert stored.columns == history.HISTORY_COLUMNS
    assert_same(rows_of_spark(stored), rows_of_spark(built))
    history.write_history(built.where("year > 2000"), path)
    assert history.read_history(spark, path).where("year <= 2000").count() == 0


def test_join_small_broadcasts_by_bytes(spark):
    big = spark.range(1000).select((F.col("id") % 7).alias("k"), F.col("id"))
    small = spark.range(7).select(F.col("id").alias("k"), (F.col("id") * 10).alias("v"))
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    try:
        for most, join in ((before, "BroadcastHashJoin"), ("100", "SortMergeJoin")):
            spark.conf.set(threshold, most)
            joined = join_small(big, small, on="k")
            assert join in joined._jdf.queryExecution().executedPlan().toString()
            assert joined.where("v = k * 10").count() == 1000
    finally:
        spark.conf.set(threshold, before)


@pytest.mark.parametrize("planar", [True, False])
def test_tiles_hold_about_equal_numbers_however_sites_crowd(spark, monkeypatch, planar):
    monkeypatch.setattr(nearest, "TILE_SITES", 20)
    crowd = spark.range(1900).select((50 + F.rand(1) / 100).alias("_s0"), (9 + F.rand(2) / 100).alias("_s1"))
    far = spark.range(100).select((F.rand(3) * 180 - 90).alias("_s0"), (F.rand(4) * 360 - 180).alias("_s1"))
    sites = crowd.unionByName(far if planar else far.withColumn("_s1", F.lit(0.0))).checkpoint()
    placed, tiles = nearest.tile_sites(sites, planar)
    held = [r["count"] for r in placed.groupBy("_tile").count().collect()]
    assert sum(held) == 2000 and max(held) <= 60 and len(held) >= 60
    points = np.random.default_rng(5).uniform((-90, -180), (90, 180), (300, 2))
    asked, _ = tiles.candidates(points[:, 0], points[:, 1] if planar else np.zeros(300))
    assert set(asked) == set(range(300)) and len(asked) < 20 * 300  # far points don't meet the whole crowd


def test_served_history_rebuilds_when_the_input_changes(spark, sf0001, tmp_path):
    from thermoscope.plans import history_jobs
    folder = str(tmp_path / "tables")
    monthly = read_table(spark, sf0001, "station_months")
    monthly.write.parquet(f"{folder}/station_months.parquet")
    first = history_jobs.served_history(spark, folder)
    again = history_jobs.served_history(spark, folder)
    assert first.inputFiles() == again.inputFiles()
    before = first.count()
    monthly.where("Country != 'Kaldora'").write.mode("overwrite").parquet(f"{folder}/station_months.parquet")
    changed = history_jobs.served_history(spark, folder)
    assert changed.inputFiles() != first.inputFiles()
    assert changed.where("Country = 'Kaldora'").count() == 0 and changed.count() < before
