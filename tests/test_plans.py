"""Physical plans: pruning reaches the scans, no cartesian products, no Python per row."""

from __future__ import annotations

import re

import pytest

from thermoscope.operators import history as h
from thermoscope.operators import reports
from thermoscope.operators.nearest import nearest_match
from thermoscope.plans import history_jobs, live_jobs, log_jobs
from thermoscope.sources.tables import read_table

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "MapInPandas",
             "FlatMapGroupsInPandas"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def steps(plan):
    """All operators of a plan that has run."""
    name = plan.nodeName()
    inner = [plan.executedPlan()] if name.startswith("AdaptiveSparkPlan") else [plan.plan()] if name.endswith("QueryStage") else []
    children = plan.children()
    for child in inner + [children.apply(i) for i in range(children.size())]:
        yield from steps(child)
    yield plan


def test_country_lookup_reads_one_partition(spark, sf0001):
    stored = h.read_history(spark, history_jobs.store_history(spark, sf0001))
    df = reports.history_by_country(stored, "Kaldora")
    assert re.search(r"PartitionFilters: \[isnotnull\(Country#\d+\), \(Country#\d+ = Kaldora\)\]", plan_text(df))
    assert {r["Country"] for r in df.collect()} == {"Kaldora"}


def test_raw_scan_reads_only_used_columns(spark, sf0001):
    text = plan_text(history_jobs.history(spark, sf0001))
    assert "ReadSchema: struct<dt:string,AverageTemperature:string,City:string,Country:string," in text
    assert "AverageTemperatureUncertainty" not in text


def test_year_filter_is_pushed_to_stored_scan(spark, sf0001):
    stored = h.read_history(spark, history_jobs.store_history(spark, sf0001))
    assert "PushedFilters: [IsNotNull(year), EqualTo(year,2000)]" in plan_text(reports.history_by_year(stored, 2000))


JOBS = [
    (history_jobs, ["history", "monthly_anomalies", "city_stats", "latest_year", "warming_trend",
                    "period_comparison", "dataset_summary", "hemisphere_warming"]),
    (live_jobs, ["forecast_decode", "trailing_stats"]),
    (log_jobs, ["log_alerts", "log_silence", "log_latency_approx", "log_distinct_series", "log_period_offset"]),
]


@pytest.mark.parametrize("module,name", [(m, n) for m, names in JOBS for n in names])
def test_no_cartesian_or_python_operators(spark, sf0001, module, name):
    text = plan_text(getattr(module, name)(spark, sf0001))
    for op in FORBIDDEN:
        assert op not in text, f"{name} plans {op}"


def test_snapshot_plan_has_no_cartesian(spark, sf0001):
    text = plan_text(live_jobs.snapshot(spark, sf0001))
    for op in FORBIDDEN:
        assert op not in text


def test_history_scans_and_shuffles_the_raw_export_once(spark, sf0001):
    df = history_jobs.history(spark, sf0001)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "ReusedExchange" in final
    assert final.count("FileScan parquet") == 1


def test_poll_matches_are_broadcast_to_the_polls(spark, sf0001):
    df = live_jobs.scored_polls(spark, sf0001)
    assert "BroadcastHashJoin" in plan_text(df)


@pytest.mark.parametrize("metric", ["planar", "latitude"])
def test_a_point_meets_tiles_and_not_each_of_their_stations(spark, metric):
    stations = spark.range(1000).selectExpr("id", "id % 40 + id / 1000D as slat", "id / 25D as slon")
    points = spark.range(50).selectExpr("id % 40 + 0.3D as plat", "id / 2D as plon")
    df = nearest_match(points, stations, point_lat="plat", point_lon="plon" if metric == "planar" else None, station_lat="slat",
                       station_lon="slon" if metric == "planar" else None, tie_keys=["id"], carry=[], metric=metric)
    assert df.count() and df.collect()
    joined = [s.metrics().apply("numOutputRows").value() for s in steps(df._jdf.queryExecution().executedPlan()) if "Join" in s.nodeName()]
    assert joined and 0 < max(joined) <= 50 * 9


def test_quality_report_shuffles_the_rows_once(spark, sf0001, monkeypatch):
    monkeypatch.setattr(h, "REPORT_ROWS", 1000)
    monthly = read_table(spark, sf0001, "station_months")
    df = h.quality_report(monthly)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("Exchange hashpartitioning") == 2


def test_log_tail_over_stored_records_reads_only_its_days(spark, sf0001):
    text = plan_text(log_jobs.log_tail(spark, sf0001))
    assert re.search(r"PartitionFilters: \[isnotnull\(date#\d+\), \(date#\d+ >= 2026-01-18\), \(date#\d+ <= 2026-01-19\)\]",
                     text), text[:3000]
