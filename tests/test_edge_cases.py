"""Small hand-built inputs with known answers, including odd rows."""

from __future__ import annotations

import datetime as dt
import json
import math
import random

import pytest
from pyspark.sql import functions as F

from thermoscope.functions import columns as C
from thermoscope.operators import history, live, logs, nearest
from thermoscope.plans import log_jobs, stream_jobs
from thermoscope.sources.tables import STATION_MONTHS_SCHEMA, WEATHER_POLLS_SCHEMA


def _months(spark, rows):
    """Monthly export rows: (dt, temperature text, City, Country, Latitude, Longitude)."""
    full = [(d, t, None, c, k, la, lo) for d, t, c, k, la, lo in rows]
    return spark.createDataFrame(full, STATION_MONTHS_SCHEMA)


def _year_rows(year, temps, city="Alpha", country="Testland", lat="10.00N", lon="5.00E"):
    return [(f"{year}-{m:02d}-01", t, city, country, lat, lon) for m, t in enumerate(temps, start=1)]


def test_clean_drops_unusable_rows(spark):
    rows = [("2000-01-01", "", "A", "K", "1.00N", "1.00E"), ("2000-02-01", "abc", "A", "K", "1.00N", "1.00E"),
            ("2000-03-01", "NaN", "A", "K", "1.00N", "1.00E"), ("bad", "3.0", "A", "K", "1.00N", "1.00E"),
            (None, "3.0", "A", "K", "1.00N", "1.00E"), ("2000-4-01", "3.0", "A", "K", "1.00N", "1.00E"),
            ("2000-05-01", "Infinity", "A", "K", "1.00N", "1.00E"), ("2000-06-01", "-3.250", "A", "K", "1.00N", "1.00E")]
    out = history.clean_monthly(_months(spark, rows)).collect()
    assert [(r["year"], r["month"], r["AverageTemperature"]) for r in out] == [(2000, 6, -3.25)]


def test_clean_takes_only_plain_dates_and_numbers(spark):
    texts = [("2000-01-1T", "3.0"), ("2000-01-1 ", "3.0"), ("2000-02-01", "3.5f"), ("2000-03-01", "4.5d"),
             ("2000-04-01", "0x1p3"), ("2000-05-01", "1.5e1"), ("2000-06-01", "-.5"), ("2000-02-30", "1.0")]
    out = history.clean_monthly(_months(spark, [(d, t, "A", "K", "1.00N", "1.00E") for d, t in texts])).collect()
    assert [(r["month"], r["AverageTemperature"]) for r in out] == [(5, 15.0), (6, -0.5)]


def test_only_plain_numbers_and_dates_parse(spark):
    numbers = ["1", "-1.5", "+.5", "1.", "1e3", " 7 ", "1E-2", "3.5f", "1d", "0x1p3", "NaN", "Infinity", "-inf", "", ".", "-", "1e", "1,5", "\t1", "1\n", "1 2", None]
    got = [r[0] for r in spark.createDataFrame([(n,) for n in numbers], "t string").select(C.parse_number("t")).collect()]
    assert got == [1.0, -1.5, 0.5, 1.0, 1000.0, 7.0, 0.01] + [None] * 15
    dates = ["2000-02-29", "1743-01-01", "2001-02-29", "2000-2-29", "2000-01-1T", " 2000-01-1", "2000-01-1 ", "12000-1-01", "-200-01-01", "2000/01/01", "bad", "", None]
    got = [r[0] for r in spark.createDataFrame([(d,) for d in dates], "t string").select(C.parse_date("t")).collect()]
    assert got == [dt.date(2000, 2, 29), dt.date(1743, 1, 1)] + [None] * 11


def test_parse_coordinates(spark):
    df = spark.createDataFrame([(t,) for t in ["57.05N", "23.45S", "46.63W", "10.33E", "57.05", "57.05n", "0.00N", None]],
                               "t string")
    got = df.select(C.parse_coordinate("t", "N", "S").alias("lat"), C.parse_coordinate("t", "E", "W").alias("lon")).collect()
    assert [r["lat"] for r in got] == [57.05, -23.45, None, None, None, None, 0.0, None]
    assert [r["lon"] for r in got] == [None, None, -46.63, 10.33, None, None, None, None]


def test_latitude_band_and_hemisphere_boundaries(spark):
    lats = [60.0, 30.0, 0.0, -30.0, -60.0, -60.01, None]
    df = spark.createDataFrame([(x,) for x in lats], "lat double")
    got = df.select(C.latitude_band("lat").alias("b"), C.hemisphere("lat").alias("h")).collect()
    assert [r["b"] for r in got] == ["Arctic (60°+)", "Northern Temperate (30-60°)", "Tropical North (0-30°)",
                                     "Tropical South (0-30°)", "Southern Temperate (30-60°)", "Antarctic (60°-)", None]
    assert [r["h"] for r in got] == ["Northern", "Northern", "Equatorial", "Southern", "Southern", "Southern", None]


def test_wind_vector(spark):
    uv = [(3.0, 4.0), (0.0, -5.0), (-5.0, 0.0), (0.0, 5.0), (5.0, 0.0), (0.0, 0.0), (None, 1.0)]
    df = spark.createDataFrame(uv, "u double, v double")
    got = df.select(C.wind_speed("u", "v").alias("s"), C.wind_direction("u", "v").alias("d")).collect()
    assert [None if r["s"] is None else round(r["s"], 6) for r in got] == [5.0, 5.0, 5.0, 5.0, 5.0, 0.0, None]
    assert [None if r["d"] is None else round(r["d"], 4) for r in got] == [216.8699, 0.0, 90.0, 180.0, 270.0, 270.0, None]


def test_zscore_threshold_is_strict(spark):
    df = spark.createDataFrame([(14.0, 10.0, 2.0), (14.02, 10.0, 2.0), (5.0, 10.0, 2.0), (1.0, 1.0, 0.0),
                                (1.0, None, None)], "x double, m double, s double")
    got = df.select(*C.score_columns("x", "m", "s")).collect()
    assert [(r["is_anomaly"], r["anomaly_status"]) for r in got] == [
        (False, "Normal"), (True, "Exceptionally Hot"), (True, "Exceptionally Cold"), (False, "Normal"),
        (False, "Normal")]
    assert got[3]["temperature_zscore"] is None and got[4]["temperature_zscore"] is None


def test_yearly_needs_six_rows_and_counts_repeats(spark):
    rows = _year_rows(1990, ["1.0"] * 5) + _year_rows(1991, ["2.0"] * 5) + [("1991-05-01", "2.0", "Alpha", "Testland",
                                                                           "10.00N", "5.00E")]
    yearly = history.yearly_means(history.clean_monthly(_months(spark, rows))).collect()
    assert [(r["year"], r["months_count"]) for r in yearly] == [(1991, 6)]


def test_city_zscore_and_null_city(spark):
    rows = []
    for i, year in enumerate(range(2000, 2010)):
        rows += _year_rows(year, ["20.0" if i == 9 else "10.0"] * 6)
    rows += _year_rows(2000, ["5.0"] * 6, city=None)
    rows += _year_rows(2000, ["7.0"] * 6, city="Solo")
    hist = history.build_history(_months(spark, rows))
    alpha = {r["year"]: r for r in hist.where("City = 'Alpha'").collect()}
    assert math.isclose(alpha[2009]["historical_mean_temperature"], 11.0)
    assert math.isclose(alpha[2009]["historical_stddev_temperature"], math.sqrt(10.0), rel_tol=1e-9)
    assert math.isclose(alpha[2009]["temperature_zscore"], 9 / math.sqrt(10.0), rel_tol=1e-9)
    assert alpha[2009]["anomaly_status"] == "Exceptionally Hot"
    assert math.isclose(alpha[2000]["temperature_zscore"], -1 / math.sqrt(10.0), rel_tol=1e-9)
    nulls = hist.where("City IS NULL").collect()[0]
    assert nulls["historical_mean_temperature"] is None and nulls["temperature_zscore"] is None
    assert nulls["is_anomaly"] is False and nulls["anomaly_status"] == "Normal"
    solo = hist.where("City = 'Solo'").collect()[0]
    assert solo["historical_stddev_temperature"] is None and solo["is_anomaly"] is False


def _history_rows(spark, series):
    """History-shaped rows from (City, Country, lat, year, temperature)."""
    return spark.createDataFrame(
        [(y, c, k, lat, 0.0, t) for c, k, lat, y, t in series],
        "year int, City string, Country string, latitude_numeric double, longitude_numeric double, temperature double")


def _brute_nearest(points, stations, metric):
    out = {}
    for p in points:
        best = None
        for s in stations:
            d = abs(p[0] - s[0]) if metric == "latitude" else math.sqrt((p[0] - s[0]) ** 2 + (p[1] - s[1]) ** 2)
            key = (d, s[2])
            if best is None or key < best:
                best = key
        out[p] = best
    return out


@pytest.mark.parametrize("tile_sites", [4, 128])
@pytest.mark.parametrize("metric,count", [("planar", 3), ("planar", 400), ("latitude", 50), ("latitude", 400)])
def test_nearest_equals_brute_force(spark, monkeypatch, metric, count, tile_sites):
    monkeypatch.setattr(nearest, "TILE_SITES", tile_sites)
    rng = random.Random(7 + count)
    # Clustered stations plus a few scattered ones, and points anywhere on the globe.
    stations = [(rng.uniform(40, 42), rng.uniform(10, 12), f"S{i:04d}") for i in range(count)]
    stations += [(rng.uniform(-90, 90), rng.uniform(-180, 180), f"T{i:04d}") for i in range(3)]
    points = [(round(rng.uniform(-90, 90), 4), round(rng.uniform(-180, 180), 4)) for _ in range(60)]
    points += [(41.0, 11.0), (-89.9, 179.9)]
    sdf = spark.createDataFrame(stations, "lat double, lon double, name string")
    pdf = spark.createDataFrame(points, "plat double, plon double")
    got = nearest.nearest_match(pdf, sdf, point_lat="plat", point_lon="plon" if metric == "planar" else None,
                                station_lat="lat", station_lon="lon" if metric == "planar" else None,
                                tie_keys=["name"], carry=[], metric=metric).collect()
    want = _brute_nearest(points, stations, metric)
    assert len(got) == len({p if metric == "planar" else (p[0],) for p in points})
    for r in got:
        key = (r["plat"], r["plon"]) if metric == "planar" else next(p for p in points if p[0] == r["plat"])
        d, name = want[key]
        assert r["match"]["name"] == name
        assert math.isclose(r["match"]["distance"], d, rel_tol=1e-12, abs_tol=1e-12)


def test_latitude_and_planar_matches_differ_and_no_wrap(spark):
    stations = spark.createDataFrame([("A", "K", 49.03, 2.45, 10.0, 1.0), ("B", "K", 48.90, -123.0, 12.0, 2.0)],
                                     "City string, Country string, latitude_numeric double, longitude_numeric double, "
                                     "mean_temperature double, stddev_temperature double")
    points = spark.createDataFrame([("p", 48.86, 2.35), ("q", None, 1.0)], "name string, lat double, lon double")
    planar = {r["name"]: r["City"] for r in live.nearest_station(points, stations).collect()}
    assert planar == {"p": "A", "q": None}
    by_lat = nearest.nearest_match(points, stations, point_lat="lat", point_lon=None, station_lat="latitude_numeric",
                                   station_lon=None, tie_keys=["City", "Country"], carry=[], metric="latitude").collect()
    assert [r["match"]["City"] for r in by_lat] == ["B"]
    wrap = spark.createDataFrame([("A", "K", 0.0, -179.0, 1.0, 1.0), ("B", "K", 0.0, 170.0, 1.0, 1.0)],
                                 stations.schema)
    far = spark.createDataFrame([("r", 0.0, 179.0)], "name string, lat double, lon double")
    assert live.nearest_station(far, wrap).collect()[0]["City"] == "B"
    empty = stations.limit(0)
    assert live.nearest_station(points, empty).count() == 0


def test_forecast_decode_edge_bodies(spark):
    # Made-up forecast responses for the test, including a cut-off body.
    good = json.dumps({"ts": [1769697000000, 1769707800000], "temp-surface": [293.15, 290.0],
                       "wind_u-surface": [3.0, 1.0], "wind_v-surface": [4.0, 1.0],
                       "pressure-surface": [101325.0, 101300.0], "rh-surface": [60.0, 65.0]})
    rows = [(1, "a", 1.0, 2.0, dt.datetime(2026, 1, 29), 200, good),
            (2, "b", 1.0, 2.0, dt.datetime(2026, 1, 29), 200, '{"ts": []}'),
            (3, None, 0.0, 2.5, dt.datetime(2026, 1, 29), 200, '{"ts": [1769697000000]}'),
            (4, "d", 1.0, 2.0, dt.datetime(2026, 1, 29), 200, '{"ts": [1769697000000], "temp-surface": [29'),
            (5, "e", 1.0, 2.0, dt.datetime(2026, 1, 29), 500, good),
            (6, "f", 1.0, 2.0, dt.datetime(2026, 1, 29), 200, None),
            (7, "g", 1.0, 2.0, dt.datetime(2026, 1, 29), 200, '{"ts": [1769697000000], "temp-surface": [null, 1.0]}')]
    payloads = spark.createDataFrame(rows, "fetch_id long, location_name string, latitude double, longitude double, "
                                           "fetched_at timestamp, status int, body string")
    out = {r["fetch_id"]: r for r in live.forecast_readings(payloads).collect()}
    assert set(out) == {1, 3, 7}
    assert out[1]["timestamp"] == dt.datetime(2026, 1, 29, 14, 30)
    assert math.isclose(out[1]["temperature"] - 273.15, 20.0, abs_tol=1e-9)
    assert out[3]["location_name"] == "Lat0.0_Lon2.5" and out[3]["temperature"] is None
    assert out[7]["temperature"] is None and out[7]["weather_condition"] == "unknown"


def test_poll_time_parsing(spark):
    texts = ["2026-01-05T09:00:00.000000", "2026-01-05T09:00:00Z", "2026-01-05T09:00:00", "yesterday", None,
             "2026-01-05 09:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(C.parse_iso_utc("t")).collect()]
    want = dt.datetime(2026, 1, 5, 9)
    assert got == [want, want, want, None, None, None]


def test_latency_quantiles_interpolate(spark):
    rows = [(dt.datetime(2026, 1, 1, 0, 1), d) for d in (10.0, 20.0, 30.0, 40.0, 1200.0)]
    rows += [(dt.datetime(2026, 1, 1, 0, 7), float(d)) for d in range(1, 1001)]
    recs = spark.createDataFrame(rows, "ts timestamp, duration_ms double").withColumn("service", F.lit("api"))
    exact = {r["window_start"].minute: r for r in logs.latency(recs).collect()}
    approx = {r["window_start"].minute: r for r in logs.latency_approx(recs).collect()}
    assert exact[0]["avg_duration_ms"] == 260.0 and math.isclose(exact[0]["p95_duration_ms"], 968.0)
    assert math.isclose(approx[0]["p95_duration_ms"], 968.0)
    # 1000 values 1..1000: the exact 0.94 and 0.96 quantiles are 939.06 and 959.04.
    assert 939.06 <= approx[5]["p95_duration_ms"] <= 959.04
    assert approx[5]["n"] == 1000 and approx[5]["avg_duration_ms"] == 500.5


def _lines(spark, lines, path="/var/log/climate/h1/api.log"):
    return spark.createDataFrame([(path, line) for line in lines], "path string, line string")


def test_log_parsing_quarantine_and_dedup(spark):
    # Made-up log lines for the test: a repeat, a cut-off line, plain text and a bad timestamp.
    ok = json.dumps({"timestamp": "2026-01-01T00:00:01.5Z", "level": "INFO", "service": "climate-api",
                     "message": "has ERROR inside", "line": 7, "status_code": "500", "count": 3, "city": "Oslo"})
    lines = [ok, ok, '{"timestamp": "2026-01-01T00:00:02Z", "level": "IN', "plain text",
             json.dumps({"timestamp": "yesterday", "level": "INFO"})]
    recs = logs.log_records(_lines(spark, lines)).collect()
    assert len(recs) == 1
    r = recs[0]
    assert r["ts"] == dt.datetime(2026, 1, 1, 0, 0, 1, 500000) and r["job"] == "api"
    assert r["line_no"] == 7 and r["status_code"] is None
    assert r["extras"] == {"count": "3", "city": "Oslo"}
    bad = {x["reason"] for x in logs.quarantined_lines(_lines(spark, lines)).collect()}
    assert bad == {"not_json_object", "bad_timestamp"}
    ratio = logs.error_ratio(logs.log_records(_lines(spark, lines))).collect()
    assert ratio[0]["errors"] == 1 and ratio[0]["ratio"] == 1.0


def test_stored_log_without_valid_lines_reads_as_empty(spark, tmp_path):
    # Made-up line that is no record.
    logs.write_lines(logs.parsed_lines(_lines(spark, ["plain text"])), str(tmp_path / "records"))
    stored = logs.read_records(spark, str(tmp_path / "records"))
    assert stored.count() == 0 and {"ts", "extras", "timestamp_text", "date"} <= set(stored.columns)


def test_distinct_series_tell_text_from_numbers(spark):
    # Made-up log lines: the same fields in another order, and a number written as text.
    time = '"timestamp": "2026-01-01T00:00:01Z"'
    lines = [f'{{{time}, "count": 5}}', f'{{"count": 5, {time}}}', f'{{{time}, "count": "5"}}']
    assert [r["series"] for r in logs.distinct_series(logs.log_records(_lines(spark, lines))).collect()] == [2]


def test_alert_thresholds_reach_the_stream_job(spark, sf0001):
    strict = {"error_ratio_threshold": 2.0, "critical_min": 10**6, "traffic_per_minute": 1e9}
    assert stream_jobs.log_alerts_stream(spark, sf0001, **strict).count() == 0
    assert log_jobs.log_alerts(spark, sf0001, **strict).count() == 0


def test_job_label_from_file_name(spark):
    df = spark.createDataFrame([("/v/a/etl-2026-01-05.log",), ("/v/a/stream-2026.log",), ("/v/etl-x/api.log",)], "p string")
    assert [r[0] for r in df.select(logs.job_label("p")).collect()] == ["etl", "stream", "api"]


def test_silence_spans_bucket_edges(spark):
    times = [dt.datetime(2026, 1, 1, 0, 59, 0), dt.datetime(2026, 1, 1, 1, 2, 0), dt.datetime(2026, 1, 1, 1, 2, 0),
             dt.datetime(2026, 1, 1, 1, 3, 0), dt.datetime(2026, 1, 1, 3, 30, 0)]
    recs = spark.createDataFrame([("api", t) for t in times], "service string, ts timestamp")
    got = sorted((r["last_seen"], r["silent_seconds"]) for r in logs.silence(recs, 120.0).collect())
    assert got == [(dt.datetime(2026, 1, 1, 0, 59), 180.0), (dt.datetime(2026, 1, 1, 1, 3), 8820.0)]


def test_field_filter_absent_field_is_empty_text(spark):
    # Made-up log lines for the test.
    lines = [json.dumps({"timestamp": "2026-01-01T00:00:00Z", "service": "s", "user": "u1", "limit": 50}),
             json.dumps({"timestamp": "2026-01-01T00:00:00Z", "service": "s"})]
    recs = logs.log_records(_lines(spark, lines))
    assert logs.field_filter(recs, [("user", "=", "")]).count() == 1
    assert logs.field_filter(recs, [("limit", ">", 10)]).count() == 1
    assert logs.field_filter(recs, [("user", "=~", "u.")]).count() == 1
    assert logs.field_filter(recs, [("user", "!~", "u.")]).count() == 1


def test_polls_scoring_keeps_repeats_and_missing_coordinates(spark):
    # Made-up station and polls for the test, including a repeated poll and one without coordinates.
    stations = spark.createDataFrame([("A", "K", 10.0, 10.0, 20.0, 2.0)],
                                     "City string, Country string, latitude_numeric double, longitude_numeric double, "
                                     "mean_temperature double, stddev_temperature double")
    polls = spark.createDataFrame([
        ("2026-01-01T00:00:00.000000", "2026-01-01T00:00:10.000000", "p", 11.0, 11.0, 25.0, 1.0, 1.0, 1e5, 50.0),
        ("2026-01-01T00:00:00.000000", "2026-01-01T00:00:10.000000", "p", 11.0, 11.0, 25.0, 1.0, 1.0, 1e5, 50.0),
        ("2026-01-01T00:00:00.000000", None, "q", None, 3.0, 19.0, None, 1.0, 1e5, 50.0)], WEATHER_POLLS_SCHEMA)
    out = live.score_polls(polls, stations).collect()
    assert len(out) == 3
    p = [r for r in out if r["location_name"] == "p"]
    assert all(r["City"] == "A" and r["anomaly_status"] == "Exceptionally Hot" for r in p)
    q = [r for r in out if r["location_name"] == "q"][0]
    assert q["City"] is None and q["timestamp"] is None and q["is_anomaly"] is False


def test_generated_names_use_plain_decimals(spark):
    df = spark.createDataFrame([(None, 0.0001, -0.0005), (None, 48.8566, 2.3522), (None, 0.0, -0.0), ("X", 1.0, 2.0)],
                               "name string, lat double, lon double")
    got = [r[0] for r in df.select(C.point_name("name", "lat", "lon")).collect()]
    assert got == ["Lat0.0001_Lon-0.0005", "Lat48.8566_Lon2.3522", "Lat0.0_Lon-0.0", "X"]


def test_decode_newline_joined_poll_batches(spark):
    # Made-up poll batch for the test: two polls, a blank line and a cut-off line.
    batch = "\n".join([
        json.dumps({"timestamp": "2026-01-05T09:00:00.000000", "poll_time": "2026-01-05T09:01:00Z",
                    "location_name": "A", "latitude": 1.0, "longitude": 2.0, "temperature_celsius": 3.5}),
        "",
        json.dumps({"timestamp": "2026-01-05T09:00:00.000000", "location_name": "B", "latitude": 4.0,
                    "longitude": 5.0, "wind_u": 1.0}),
        '{"timestamp": "2026-01-05T09:00:00.000000", "location_na',
    ])
    polls = live.decode_poll_batches(spark.createDataFrame([(batch,)], "value string")).collect()
    assert [(p["location_name"], p["temperature_celsius"], p["wind_u"]) for p in polls] == [("A", 3.5, None), ("B", None, 1.0)]


def test_missing_history_is_empty_only_when_allowed(spark, tmp_path):
    missing = str(tmp_path / "nothing-here")
    assert history.read_history(spark, missing, missing_ok=True).count() == 0
    with pytest.raises(Exception):
        history.read_history(spark, missing).collect()


def test_silence_equals_brute_force_on_random_times(spark):
    rng = random.Random(11)
    base = dt.datetime(2026, 1, 1)
    rows = []
    for service in ("api", "etl", None):
        t = 0.0
        for _ in range(300):
            t += rng.choice([0.0, 1.0, 30.0, 119.0, 120.0, 121.0, 500.0, rng.uniform(0, 400)])
            rows.append((service, base + dt.timedelta(seconds=t)))
    recs = spark.createDataFrame(rows, "service string, ts timestamp")
    got = sorted(((r["service"] or ""), r["last_seen"], r["next_seen"]) for r in logs.silence(recs, 120.0).collect())
    want = []
    for service in ("api", "etl", None):
        times = sorted({t for s, t in rows if s == service})
        for a, b in zip(times, times[1:]):
            if (b - a).total_seconds() > 120.0:
                want.append(((service or ""), a, b))
    assert got == sorted(want)
