"""Fetching forecasts through a pluggable transport, then decoding the landed responses."""

from __future__ import annotations

import json
import os
import tempfile

from thermoscope.operators import live
from thermoscope.sources.forecast import ask_with, fetch_forecasts, http_transport, land_forecasts


def _fake_transport(request):
    # Made-up responses for the test: one good forecast, one rate-limited point, one cut-off body.
    if request["lat"] > 40:
        body = {"ts": [1769697000000, 1769707800000], "temp-surface": [293.15, 290.0],
                "wind_u-surface": [3.0, 1.0], "wind_v-surface": [4.0, 1.0],
                "pressure-surface": [101325.0, 101300.0], "rh-surface": [60.0, 65.0]}
        return 200, json.dumps(body)
    if request["lat"] > 0:
        return 429, json.dumps({"error": "too many requests"})
    return 200, '{"ts": [17696970'


def test_fetch_lands_every_point_and_decodes_the_good_ones(spark):
    points = spark.createDataFrame([("Paris", 48.8566, 2.3522), (None, 10.0, 20.0), ("South", -33.9, 151.2)],
                                   "name string, lat double, lon double")
    folder = os.path.join(tempfile.mkdtemp(prefix="landing-"), "forecasts")
    land_forecasts(fetch_forecasts(points, ask_with(_fake_transport, partitions=2)), folder)
    landed = spark.read.parquet(folder)
    rows = {r["location_name"]: r for r in landed.collect()}
    assert set(rows) == {"Paris", "Lat10.0_Lon20.0", "South"}
    assert rows["Paris"]["status"] == 200 and rows["Lat10.0_Lon20.0"]["status"] == 429
    assert landed.select("fetch_id").distinct().count() == 3
    readings = live.forecast_readings(landed).collect()
    assert len(readings) == 1
    r = readings[0]
    assert r["location_name"] == "Paris"
    assert abs(r["temperature"] - 293.15) < 1e-9
    assert abs(r["wind_speed"] - 5.0) < 1e-9
    assert abs(r["wind_direction"] - 216.86989764584402) < 1e-6
    rejected = {x["location_name"]: x["reason"] for x in live.rejected_forecasts(landed).collect()}
    assert rejected == {"Lat10.0_Lon20.0": "status", "South": "unparseable body"}


def test_a_repeated_task_asks_under_the_same_ids_and_each_run_under_new_ones(spark):
    points = spark.createDataFrame([("a", 50.0, 1.0), ("a", 50.0, 1.0), ("b", 60.0, 1.0)], "name string, lat double, lon double")
    responses = fetch_forecasts(points, ask_with(_fake_transport, partitions=3))
    first, again = ({r["fetch_id"] for r in responses.collect()} for _ in range(2))
    assert first == again and len(first) == 3
    assert not first & {r["fetch_id"] for r in fetch_forecasts(points, ask_with(_fake_transport)).collect()}


def test_an_unreachable_service_is_a_status():
    assert http_transport("http://127.0.0.1:9/", "made-up key for the test", timeout=1)({"lat": 1.0}) == (504, None)
