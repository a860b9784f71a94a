"""Stored live tables: compaction beside a running stream, days corrected by late polls, and odd input."""

from __future__ import annotations

import datetime as dt
import json
import os
import threading

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, rows_of_spark
from thermoscope import storage
from thermoscope.operators import history, live
from thermoscope.plans import live_jobs, stream_jobs
from thermoscope.sources.tables import FORECAST_PAYLOADS_SCHEMA, STATION_MONTHS_SCHEMA, WEATHER_POLLS_SCHEMA, read_table
from thermoscope.streaming import history as history_stream
from thermoscope.streaming import live as live_stream


@pytest.fixture(scope="module")
def polls(spark, sf0001):
    return read_table(spark, sf0001, "weather_polls").limit(600).cache()


def _data_files(path):
    return sum(name.endswith(".parquet") for _, _, names in os.walk(path) for name in names)


def test_compaction_changes_files_and_no_rows(spark, sf0001, polls, monkeypatch):
    stations = live_jobs.store_baselines(spark, sf0001)[0]
    out = f"{storage.run_dir(spark, 'compaction')}/live"
    parts = polls.randomSplit([1.0] * 5, seed=1)
    for n in range(3):
        live_stream.write_scored_batch(parts[n], n, stations, out)
    rows = lambda: sorted(map(str, live_stream.read_live_history(spark, out).collect()))
    before, files = rows(), _data_files(out)

    real = live_stream.write_by
    with monkeypatch.context() as m:  # a run that breaks off halfway leaves the table as it was
        m.setattr(live_stream, "write_by", lambda rows, column, path: (real(rows.limit(5), column, path), 1 / 0))
        with pytest.raises(ZeroDivisionError):
            live_stream.compact_live_history(spark, out)
    assert rows() == before

    with monkeypatch.context() as m:  # the stream writes a batch while files are merged
        def meanwhile(rows, column, path):
            real(rows, column, path)
            real(live.score_polls(parts[3], stations, materialize=False), column, f"{out}/{live_stream.BATCH}3")
        m.setattr(live_stream, "write_by", meanwhile)
        assert live_stream.compact_live_history(spark, out) == 3
    live_stream.write_scored_batch(parts[2], 2, stations, out)  # a replay of a merged batch
    live_stream.write_scored_batch(parts[4], 4, stations, out)
    everything = sorted(map(str, live.score_polls(polls, stations).collect()))
    assert rows() == everything

    assert live_stream.compact_live_history(spark, out) == 3 and rows() == everything
    assert live_stream.compact_live_history(spark, out) == 0 and rows() == everything
    assert len(live_stream._finished(spark, out)[2]) == 1 and _data_files(f"{out}/part=merged-4") < files


def test_only_own_folders_are_ever_removed(spark, tmp_path):
    (tmp_path / "other").mkdir()
    assert not storage.discard(spark, str(tmp_path / "other")) and (tmp_path / "other").exists()
    copies = [storage.replace_copy(spark, "t", "source", storage.run_dir(spark, "t")) for _ in range(4)]
    for path in copies:
        os.makedirs(path)
    storage.replace_copy(spark, "t", "source", storage.run_dir(spark, "t"))
    assert [os.path.exists(path) for path in copies] == [True, True, False, True]


def test_other_threads_take_folders_while_a_table_is_built(spark, tmp_path):
    def build():
        taken = []
        thread = threading.Thread(target=lambda: taken.append(storage.run_dir(spark, "batch")), daemon=True)
        thread.start()
        thread.join(30)
        assert taken
        return str(tmp_path)

    assert storage.stored_once(spark, "built_with_threads", [], build) == str(tmp_path)


def test_first_query_of_the_live_history_runs_its_stream(spark, tmp_path):
    months = [(f"{year}-{month:02d}-01", str(month + year % 7)) for year in (2001, 2002) for month in range(1, 13)]  # made up for the test
    station = {"City": "Oldport", "Country": "Norvia", "Latitude": "10.00N", "Longitude": "20.00E"}
    poll = {"location_name": "pier", "latitude": 10.5, "longitude": 20.5, "temperature_celsius": 7.0,
            "timestamp": "2026-01-29T12:00:00Z", "poll_time": "2026-01-29T12:00:00Z"}
    tables = [("station_months", STATION_MONTHS_SCHEMA, [{"dt": day, "AverageTemperature": t, **station} for day, t in months]),
              ("weather_polls", WEATHER_POLLS_SCHEMA, [poll] * 3)]
    for name, schema, rows in tables:
        spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in rows], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert [tuple(r)[1] for r in stream_jobs.stream_batch_counts(spark, str(tmp_path)).collect()] == [3]
    assert [r["City"] for r in stream_jobs.live_history_lookup(spark, str(tmp_path)).collect()] == ["Oldport"] * 3


def test_polls_are_evened_out_before_a_task_sorts_them_by_country(spark, sf0001, polls, tmp_path):
    """Polls of one input partition are written by several tasks, unless there are too few to be worth it."""
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    stations = live_jobs.store_baselines(spark, sf0001)[0]
    before = spark.conf.get(merging)
    try:
        spark.conf.set(merging, "false")
        live_stream.write_scored_batch(polls.coalesce(1), 0, stations, str(tmp_path))
    finally:
        spark.conf.set(merging, before)
    tasks = {name.split("-")[1] for _, _, names in os.walk(tmp_path) for name in names if name.startswith("part-")}
    assert len(tasks) > 1
    assert live_stream.read_live_history(spark, str(tmp_path)).count() == polls.count()


def test_days_are_the_same_in_any_order_and_over_restarts(spark, polls, tmp_path):
    late = polls.unionByName(polls.limit(50)).withColumn("_order", F.rand(7)).orderBy("_order").drop("_order").collect()
    landing, out, checkpoint = (str(tmp_path / n) for n in ("landing", "out", "checkpoint"))
    for start in range(0, len(late), 170):
        spark.createDataFrame(late[start:start + 170], WEATHER_POLLS_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        live_stream.start_daily_weather(spark, landing, out, checkpoint, {"availableNow": True}).awaitTermination()
    got = live_stream.read_daily_weather(spark, out)
    assert_same(rows_of_spark(got), rows_of_spark(live.daily_weather(live.daily_parts(polls.distinct()))), got.columns)
    assert got.agg(F.sum("polls")).first()[0] < polls.count() + 1


def test_no_polls_give_no_rows(spark, sf0001, tmp_path):
    folder = str(tmp_path / "tables")
    spark.createDataFrame([], WEATHER_POLLS_SCHEMA).write.parquet(f"{folder}/weather_polls.parquet")
    read_table(spark, sf0001, "station_months").where("Country = 'Kaldora'").write.parquet(f"{folder}/station_months.parquet")
    for job in (stream_jobs.live_scoring_stream, stream_jobs.live_monthly_scoring, stream_jobs.live_history_compaction,
                stream_jobs.live_history_lookup, stream_jobs.stream_batch_counts, stream_jobs.live_daily_weather,
                live_jobs.trailing_stats, live_jobs.trailing_series):
        assert job(spark, folder).count() == 0, job.__name__


def test_empty_country_stays_apart_from_none(spark, tmp_path):
    months = [(f"{year}-{m:02d}-01", str(m + year / 7), None, "Ab", country, "1.00N", "1.00E")
              for country in ("", None, "Xy") for year in (2000, 2001) for m in range(1, 8)]
    built = history.build_history(spark.createDataFrame(months, STATION_MONTHS_SCHEMA))
    history.write_history(built, str(tmp_path / "history"))
    stored = history.read_history(spark, str(tmp_path / "history"))
    assert_same(rows_of_spark(stored), rows_of_spark(built), stored.columns)
    assert stored.where("Country = ''").count() == 2 and stored.where("Country is null").count() == 2


def test_forecast_bodies_keep_good_readings_and_reject_bad_text(spark):
    """Bodies made up for the test: each array element stands for itself."""
    steps = '{"ts": [1769697000000, "x", 1769707800000], "temp-surface": ["warm", 280.5, 281.5], "rh-surface": {"a": 1}, "pressure-surface": [true], "wind_u-surface": [3], "wind_v-surface": [4.0, 1]}'
    bodies = [steps, steps + " {}", f"[{steps}]", '{"ts": ["1769697000000"]}', '{"ts": 1769697000000}', '{"ts": [1769697000000.0]}', "null", ""]
    moment = dt.datetime(2026, 1, 29)
    payloads = spark.createDataFrame([(i, "p", 1.0, 2.0, moment, 200, b) for i, b in enumerate(bodies)], FORECAST_PAYLOADS_SCHEMA)
    readings = {r["fetch_id"]: r for r in live.forecast_readings(payloads).collect()}
    assert set(readings) == {0, 5}
    r = readings[0]
    assert (r["temperature"], r["wind_speed"], r["pressure"], r["humidity"]) == (None, 5.0, None, None)
    got = sorted(tuple(r) for r in live.forecast_steps(payloads.where("fetch_id = 0")).select("step", "temperature", "wind_u", "wind_v").collect())
    assert got == [(1769697000000.0, None, 3.0, 4.0), (1769707800000.0, 281.5, None, None)]
    assert json.loads(steps)["ts"][1] == "x"


def test_quality_report_adds_up(spark, sf001):
    monthly = read_table(spark, sf001, "station_months")
    report = history.quality_report(monthly)
    assert report.where("total_rows != bad_date + bad_temperature + valid_rows").count() == 0
    kept = history.build_history(monthly).groupBy("Country").count()
    both = report.join(kept, "Country").where("station_years - short_station_years != count")
    assert both.count() == 0 and report.agg(F.sum("total_rows")).first()[0] == monthly.count()


def _land(spark, rows, schema, pieces, landing, start):
    """Let ``start`` take ``rows`` in, a few files at a time and a new query each time."""
    size = -(-len(rows) // pieces)
    for i in range(pieces):
        spark.createDataFrame(rows[i * size:(i + 1) * size], schema).coalesce(1).write.mode("append").parquet(landing)
        start().awaitTermination()


def test_late_polls_correct_stored_episodes(spark, sf0001, polls, tmp_path):
    stations, months = live_jobs.store_baselines(spark, sf0001)
    rows = polls.withColumn("_order", F.rand(3)).orderBy("_order").drop("_order").collect()
    landing, out, checkpoint = (str(tmp_path / n) for n in ("landing", "out", "checkpoint"))
    _land(spark, rows, WEATHER_POLLS_SCHEMA, 3, landing, lambda: live_stream.start_anomaly_episodes(
        spark, landing, stations, months, out, checkpoint, {"availableNow": True}))
    got = live_stream.read_anomaly_episodes(spark, out)
    want = live.anomaly_episodes(live.score_polls_by_month(polls, stations, months))
    assert_same(rows_of_spark(got), rows_of_spark(want.select(*got.columns)), got.columns)


def test_deliveries_leave_the_history_of_all_rows(spark, sf0001, tmp_path):
    monthly = read_table(spark, sf0001, "station_months").where("Country < 'L'").cache()
    first = monthly.where("Country != 'Kaldora'").unionByName(monthly.where("Country = 'Kaldora' and dt < '1950'"))
    out = str(tmp_path / "out")
    history_stream.add_delivery(first, 0, out)
    before = {f: os.stat(f).st_mtime_ns for f in first_files(out)}
    for _ in range(2):  # the second time as a replay
        history_stream.add_delivery(monthly.where("Country = 'Kaldora' and not (dt < '1950')"), 1, out)
    got = history_stream.read_refreshed_history(spark, out)
    want = history.build_history(monthly.where("not (Country = 'Kaldora' and dt is null)"))
    assert_same(rows_of_spark(got), rows_of_spark(want), got.columns)
    assert {f: os.stat(f).st_mtime_ns for f in first_files(out)} == before
    assert all("Country=Kaldora" in f for f in first_files(out, 1))


def first_files(out, delivery=0):
    return [os.path.join(d, n) for d, _, names in os.walk(f"{out}/history/delivery={delivery}") for n in names if n.endswith(".parquet")]
