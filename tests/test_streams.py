"""Streaming jobs: bounded runs equal the batch results; restarts add nothing."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck, rows_of_duck, rows_of_spark
from thermoscope.operators import live, logs
from thermoscope.operators.sql import sql_for
from thermoscope.plans import stream_jobs
from thermoscope.plans.history_jobs import history
from thermoscope.sources.tables import read_table
from thermoscope.streaming import live as live_stream
from thermoscope.streaming import logs as log_stream


def test_forecast_polls_match_sql(spark, sf001):
    df = stream_jobs.forecast_polls(spark, sf001)
    assert_same(rows_of_spark(df), rows_of_duck(duck(sf001), sql_for("forecast_polls")), df.columns)


def test_batch_counts_add_up(spark, sf0001):
    counts = stream_jobs.stream_batch_counts(spark, sf0001).collect()
    polls = read_table(spark, sf0001, "weather_polls").count()
    assert sum(r["scored"] for r in counts) == polls
    assert all(0 <= r["anomalous"] <= r["scored"] for r in counts)


def test_scoring_without_stations_stores_no_rows(spark, sf0001, tmp_path):
    stations = live.stations_with_coordinates(history(spark, sf0001)).where("false")
    out, counts = str(tmp_path / "history"), str(tmp_path / "counts")
    live_stream.write_scored_batch(read_table(spark, sf0001, "weather_polls"), 0, stations, out, counts)
    assert live_stream.read_live_history(spark, out).count() == 0
    assert [(r["scored"], r["anomalous"]) for r in spark.read.parquet(counts).collect()] == [(0, 0)]


def _land_in_pieces(spark, source_dir, table, pieces, folder):
    """Write a table as several files in row order, so a stream sees several micro-batches."""
    df = read_table(spark, source_dir, table).withColumn("_pos", F.monotonically_increasing_id())
    ordered = df.orderBy("_pos").drop("_pos").coalesce(1).collect()
    schema = df.drop("_pos").schema
    size = (len(ordered) + pieces - 1) // pieces
    for i in range(pieces):
        part = ordered[i * size:(i + 1) * size]
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(os.path.join(folder, f"piece={i:03d}"))
    return [os.path.join(folder, f"piece={i:03d}") for i in range(pieces)]


def test_live_scoring_restart_loses_and_repeats_nothing(spark, sf0001):
    scratch = tempfile.mkdtemp(prefix="live-restart-")
    landing = os.path.join(scratch, "landing")
    pieces = _land_in_pieces(spark, sf0001, "weather_polls", 4, os.path.join(scratch, "pieces"))
    os.makedirs(landing)
    stations_path = os.path.join(scratch, "stations")
    live.stations_with_coordinates(history(spark, sf0001)).write.parquet(stations_path)
    stations = spark.read.parquet(stations_path)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    for i, piece in enumerate(pieces):
        for name in os.listdir(piece):
            if name.endswith(".parquet"):
                os.link(os.path.join(piece, name), os.path.join(landing, f"{i:03d}-{name}"))
        q = live_stream.start_live_scoring(spark, landing, stations, out, ck, trigger={"availableNow": True})
        q.awaitTermination()
    got = live_stream.read_live_history(spark, out)
    want = live.score_polls(read_table(spark, sf0001, "weather_polls"), stations)
    assert got.count() == read_table(spark, sf0001, "weather_polls").count()
    assert_same(rows_of_spark(got), rows_of_spark(want.select(*live.LIVE_HISTORY_COLUMNS)), got.columns)


def test_log_counts_stream_over_pieces_equals_batch(spark, sf0001):
    scratch = tempfile.mkdtemp(prefix="log-pieces-")
    landing = os.path.join(scratch, "landing")
    pieces = _land_in_pieces(spark, sf0001, "service_logs", 5, os.path.join(scratch, "pieces"))
    os.makedirs(landing)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    last = None
    for i, piece in enumerate(pieces):
        for name in os.listdir(piece):
            if name.endswith(".parquet"):
                os.link(os.path.join(piece, name), os.path.join(landing, f"{i:03d}-{name}"))
        last = log_stream.start_log_counts(spark, landing, out, ck, trigger={"availableNow": True})
        last.awaitTermination()
    emitted = spark.read.parquet(out)
    keys = ["window_start", "group_value"]
    assert emitted.groupBy(*keys).count().where("count > 1").count() == 0, "a window was emitted twice"
    batch = logs.log_counts(logs.log_records(read_table(spark, sf0001, "service_logs")), "5 minutes", "level")
    final = log_stream.close_open_windows(emitted, batch, log_stream.final_watermark(last))
    assert_same(rows_of_spark(final), rows_of_spark(batch), final.columns)


def test_replayed_batch_is_written_once(spark, sf0001, tmp_path):
    stations_path = str(tmp_path / "stations")
    live.stations_with_coordinates(history(spark, sf0001)).write.parquet(stations_path)
    stations = spark.read.parquet(stations_path)
    polls = read_table(spark, sf0001, "weather_polls")
    first, second = polls.randomSplit([0.5, 0.5], seed=3)
    out, counts = str(tmp_path / "out"), str(tmp_path / "counts")
    live_stream.write_scored_batch(first, 0, stations, out, counts)
    live_stream.write_scored_batch(second, 1, stations, out, counts)
    live_stream.write_scored_batch(second, 1, stations, out, counts)
    live_stream.write_scored_batch(polls.limit(0), 2, stations, out, counts)
    assert live_stream.read_live_history(spark, out).count() == polls.count()
    per_batch = {r["batch_id"]: r["scored"] for r in spark.read.parquet(counts).collect()}
    assert sum(per_batch.values()) == polls.count() and set(per_batch) == {0, 1}


def test_log_alerts_stream_over_pieces_fires_each_window_once(spark, sf0001):
    scratch = tempfile.mkdtemp(prefix="alert-pieces-")
    landing = os.path.join(scratch, "landing")
    pieces = _land_in_pieces(spark, sf0001, "service_logs", 4, os.path.join(scratch, "pieces"))
    os.makedirs(landing)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    queries = []
    for i, piece in enumerate(pieces):
        for name in os.listdir(piece):
            if name.endswith(".parquet"):
                os.link(os.path.join(piece, name), os.path.join(landing, f"{i:03d}-{name}"))
        queries = log_stream.start_log_alerts(spark, landing, out, ck, trigger={"availableNow": True})
        for q in queries:
            q.awaitTermination()
    batch = logs.alerts(logs.log_records(read_table(spark, sf0001, "service_logs")))
    five = spark.read.parquet(os.path.join(out, "five_minute"))
    one = spark.read.parquet(os.path.join(out, "one_minute"))
    emitted = five.unionByName(one)
    assert emitted.groupBy("rule", "service", "window_start").count().where("count > 1").count() == 0
    final = log_stream.close_open_windows(five, batch.where("rule != 'traffic'"),
                                          log_stream.final_watermark(queries[0])).unionByName(
        log_stream.close_open_windows(one, batch.where("rule = 'traffic'"), log_stream.final_watermark(queries[1])))
    assert_same(rows_of_spark(final), rows_of_spark(batch), final.columns)
