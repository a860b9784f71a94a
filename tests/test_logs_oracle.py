"""Log jobs against their DuckDB statements at sf0.01."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import duck
from thermoscope.operators import logs
from thermoscope.operators.quantiles import exact_quantile
from thermoscope.operators.sql import sql_for
from thermoscope.plans import log_jobs
from thermoscope.sources.tables import read_table

QUERIES = [
    "log_ingest", "log_field_filter", "trace_lookup", "slow_requests", "user_audit", "log_text_search",
    "log_tail", "log_counts", "log_rate", "log_error_ratio", "log_top_errors", "log_latency",
    "log_period_offset", "log_alerts", "log_silence", "log_format",
    "log_distinct_series", "log_label_values", "log_retention", "log_ingest_quarantine", "log_error_volume",
    "endpoint_health", "request_traces",
]


BAND_SQL = """
WITH lines AS ({records})
SELECT window_start, n, avg_duration_ms, q94, q96 FROM (
    SELECT make_timestamp(CAST(floor(epoch_us(ts) / 300000000) * 300000000 AS BIGINT)) AS window_start,
           count(*) AS n, avg(duration_ms) AS avg_duration_ms,
           quantile_cont(duration_ms, 0.94) AS q94, quantile_cont(duration_ms, 0.96) AS q96
    FROM lines WHERE duration_ms IS NOT NULL GROUP BY 1)
"""


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_approximate_latency_stays_in_band(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = {r["window_start"]: r for r in log_jobs.log_latency_approx(spark, folder).collect()}
    band = duck(folder).execute(BAND_SQL.format(records=sql_for("records"))).fetchall()
    assert len(got) == len(band)
    for start, n, avg, q94, q96 in band:
        row = got[start]
        assert row["n"] == n and abs(row["avg_duration_ms"] - avg) <= 1e-9 * max(1.0, abs(avg))
        assert q94 - 1e-9 <= row["p95_duration_ms"] <= q96 + 1e-9


def test_every_distinct_line_is_a_record_or_quarantined(spark, sf001):
    lines = read_table(spark, sf001, "service_logs")
    distinct = lines.dropDuplicates(["path", "line"])
    good = logs.log_records(lines).count()
    bad = logs.quarantined_lines(distinct).count()
    assert good + bad == distinct.count() and bad > 0


def _parsed(spark, lines):
    rows = spark.createDataFrame([("/var/log/a/api.log", x) for x in lines], "path string, line string")
    return {r["raw"]: r for r in logs.parsed_lines(rows).collect()}


def test_only_whole_objects_with_a_time_are_records(spark):
    """Lines made up for the test; the reason stands beside each, None for a record."""
    time = '"timestamp": "2026-01-01T00:00:00Z"'
    lines = {
        f"{{{time}}}": None, f"  {{{time}}}\t": None, '{"timestamp": "2026-01-01t00:00:00z"}': None,
        '{"timestamp": "2026-01-01T00:00:00.123456789+23:30"}': None, f'{{{time}, "a": 1, "a": 2}}': None,
        f"{{{time}}} tail": "not_json_object", f"{{{time}}} {{}}": "not_json_object", f"{{{time}}}}}": "not_json_object",
        f"[{{{time}}}]": "not_json_object", "": "not_json_object", "null": "not_json_object", "12": "not_json_object",
        f"{{{time}": "not_json_object", "{'timestamp': '2026-01-01T00:00:00Z'}": "not_json_object",
        f'{{{time}}},"end":"1"}}': "not_json_object", f'{{{time}, "a": NaN}}': "not_json_object",
        "{}": "bad_timestamp", '{"timestamp": null}': "bad_timestamp", '{"timestamp": 20260101}': "bad_timestamp",
        '{"timestamp": "2026-02-30T00:00:00Z"}': "bad_timestamp", '{"timestamp": "2026-01-01T00:00:00"}': "bad_timestamp",
        '{"timestamp": "2026-01-01T00:00:00+25:00"}': "bad_timestamp", '{"timestamp": "2026-01-01"}': "bad_timestamp",
    }
    assert {raw: r["reason"] for raw, r in _parsed(spark, lines).items()} == lines


def test_fields_keep_their_type_or_are_null(spark):
    line = """{"timestamp": "2026-01-01T00:00:00Z", "user": 12, "service": {"a": 1}, "level": true, "message": "12", "logger": "[x]",
        "module": "", "line": "7", "status_code": 200, "duration_ms": "NaN", "none": null, "list": [1, {"b": "c"}], "flag": false, "text": "t"}"""
    r = next(iter(_parsed(spark, [line]).values()))
    assert (r["user"], r["service"], r["level"], r["line_no"], r["duration_ms"]) == (None,) * 5
    assert (r["message"], r["logger"], r["module"], r["status_code"]) == ("12", "[x]", "", 200)
    assert r["extras"] == {"none": "null", "list": '[1,{"b":"c"}]', "flag": "false", "text": "t"}


def test_numbers_compare_as_numbers_and_read_as_written(spark):
    rows = spark.createDataFrame([(12000000.0, {"n": "NaN"}), (0.0001, {"n": "7"}), (5.0, {}), (2.5, {})], "duration_ms double, extras map<string,string>")
    assert [r[0] for r in rows.select(logs.field_text("duration_ms")).collect()] == ["12000000", "0.0001", "5", "2.5"]
    assert logs.field_filter(rows, [("n", ">", 5)]).count() == 1


def test_error_windows_add_up_panes(spark, sf001):
    records = log_jobs.records(spark, sf001)
    total = records.where(logs.is_error_line()).count()
    assert log_jobs.log_error_volume(spark, sf001).agg({"errors": "sum"}).first()[0] == 5 * total
    rows = spark.createDataFrame([("s", 59), ("s", 60), (None, 1)], "service string, s long").selectExpr("service", "timestamp_seconds(s) as ts", "'ERROR' as raw")
    got = {(r["service"], r["start"]): (r["errors"], r["alert"]) for r in logs.error_volume(rows, 90, 60, 0.02).selectExpr("*", "unix_seconds(window_start) as start").collect()}
    assert got == {("s", 0): (2, True), ("s", 60): (1, False), (None, 0): (1, False), (None, -60): (1, False)}
    assert logs.error_volume(rows, 30, 60).count() == 2  # windows with gaps: second 59 is in none


@pytest.mark.parametrize("q", [0.0, 0.5, 0.95, 1.0])
def test_exact_quantiles(spark, q):
    rows = [(k, float(v)) for k, n in ((None, 1), ("a", 2), ("b", 101), ("c", 400)) for v in [((i * 37) % n) ** 3 - 50 for i in range(n)]]
    rows += [("c", 7.25)] * 300 + [("d", None)]
    frame = spark.createDataFrame(rows, "k string, v double")
    want = {r["k"]: r["p"] for r in frame.where("v is not null").groupBy("k").agg(F.percentile("v", q).alias("p")).collect()}
    assert {r["k"]: r["quantile"] for r in exact_quantile(frame, ["k"], "v", q).collect()} == pytest.approx(want)
