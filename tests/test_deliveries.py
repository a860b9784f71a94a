"""Files as they are delivered: CSV exports with their own headers, and log files under overlapping names."""

from __future__ import annotations

import os
import re

from thermoscope.operators import logs
from thermoscope.sources.tables import read_log_files, read_station_months_csv, stream_log_files
from thermoscope.streaming.logs import start_log_ingest

COLUMNS = ["dt", "AverageTemperature", "AverageTemperatureUncertainty", "City", "Country", "Latitude", "Longitude"]


def _quoted(value):
    if value is None:
        return ""
    return '"' + value.replace('"', '""') + '"' if value == "" or any(c in value for c in ',"\n\r') else value


def test_each_csv_file_is_read_by_its_own_header(spark, tmp_path):
    """Rows made up for the test: commas, quotes, line breaks, backslashes, spaces, null beside empty text."""
    cities = ["Ab, Cd", 'say "hi"', "two\nlines", "back\\slash\\", " spaced ", "Ærø ", None, "", '"', "a\\\"b", "#x", "'y'", "cr\r\nlf"]
    rows = [{"dt": f"2000-01-{i + 1:02d}", "AverageTemperature": "1.5", "City": c, "Country": "", "Latitude": "1.00N", "Longitude": None} for i, c in enumerate(cities)]
    orders = [COLUMNS, ["more", *reversed(COLUMNS)], [c for c in COLUMNS if c != "AverageTemperatureUncertainty"]]
    folder = tmp_path / "export"
    folder.mkdir()
    for i, order in enumerate(orders):
        lines = [",".join(order), *[",".join(_quoted(r.get(c, "9" if c == "more" else None)) for c in order) for r in rows[i::3]]]
        (folder / f"part {i}.csv").write_text("\n".join(lines) + "\n", newline="")
    (folder / "only-header.csv").write_text(",".join(COLUMNS) + "\n")
    (folder / "nothing.csv").write_text("")
    got = read_station_months_csv(spark, str(folder))
    assert got.columns == COLUMNS
    key = lambda r: r["dt"]
    assert [r.asDict() for r in sorted(got.collect(), key=key)] == [{c: r.get(c) for c in COLUMNS} for r in rows]


def test_a_csv_file_is_parsed_with_exactly_its_columns(spark, tmp_path):
    """Names made up for the test: a line break, a column twice, a file name that reads as a pattern."""
    (tmp_path / "a[1] b%41.csv").write_text('"two\nlines",City,city,dt\n1,Ab,no,2000-01-01\n')
    parsed = lambda df: re.findall(r"Relation ?\[([^]]*)\] csv", df._jdf.queryExecution().analyzed().toString())
    assert [columns.count("#") for columns in parsed(read_station_months_csv(spark, str(tmp_path)))] == [4]
    (tmp_path / "b.csv").write_text("dt,City\n2000-01-02,Cd\n")
    got = read_station_months_csv(spark, str(tmp_path))
    assert sorted(columns.count("#") for columns in parsed(got)) == [2, 4]
    assert sorted((r["dt"], r["City"], r["Country"]) for r in got.collect()) == [("2000-01-01", "Ab", None), ("2000-01-02", "Cd", None)]


def _write(folder, files):
    for name, lines in files.items():
        os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
        with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as f:
            f.write("".join(line + "\n" for line in lines))


def _line(n):  # made-up log lines
    return f'{{"timestamp": "2026-01-01T00:00:{n:02d}Z", "message": "ü {n}"}}'


def test_a_log_file_that_fits_several_names_is_read_once(spark, tmp_path):
    files = {"a/etl-1.log": [_line(1), _line(2)], "b c/stream-x+y %41.log": ["end\r", ""], "b c/api.log": [_line(3)],
             "a/etl-1.log.gz.txt": ["no"], "a/ETL-2.LOG": ["no"], "notes.txt": ["no"]}
    _write(tmp_path / "logs", files)
    got = sorted((r["path"], r["line"]) for r in read_log_files(spark, str(tmp_path / "logs")).collect())
    assert got == sorted((f"/{name}", line) for name, lines in files.items() if name.endswith(".log") for line in lines)


def test_followed_log_files_lose_and_repeat_nothing_over_restarts(spark, tmp_path):
    landing, out, checkpoint = (str(tmp_path / n) for n in ("landing", "out", "checkpoint"))
    _write(landing, {"a/api.log": [_line(1), _line(1), "plain"]})
    for step in range(3):
        query = start_log_ingest(spark, stream_log_files(spark, landing, max_files_per_trigger=1), out, checkpoint, {"availableNow": True})
        query.awaitTermination()
        _write(landing, {f"a/etl-{step}.log": [_line(10 * step), _line(10 * step + 1)], f"b/stream-{step}.log": [_line(1)]})
    stored = spark.read.parquet(out)
    want = logs.parsed_lines(read_log_files(spark, landing).where("path not like '%-2.log'"))
    key = ["file", "raw", "job", "reason"]
    assert sorted(map(str, stored.select(*key).collect())) == sorted(map(str, want.select(*key).collect())) and stored.count() == 8
