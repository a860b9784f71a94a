"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["station_months", "watch_points", "forecast_payloads", "weather_polls", "service_logs"]


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)):
        if isinstance(v, float) and math.isnan(v):
            return ("nan", 0)
        return ("n", float(v))
    if isinstance(v, dict):
        return ("m", tuple(sorted((str(k), str(x)) for k, x in v.items())))
    if v is None:
        return ("0", "")
    return ("s", str(v))


def _sort_key(row):
    out = []
    for kind, v in row:
        if kind == "n":
            out.append((kind, round(v, 4)))
        else:
            out.append((kind, v))
    return tuple(out)


def _close(a, b) -> bool:
    if a == b:
        return True
    if a[0] != "n" or b[0] != "n":
        return False
    x, y = a[1], b[1]
    if abs(x - y) <= 1e-6 + 1e-9 * max(abs(x), abs(y)):
        return True
    # A rounded value on a rounding tie: either neighbour is accepted.
    for places in (1, 2, 4):
        unit = 10.0 ** -places
        if abs(abs(x - y) - unit) < 1e-9 and abs(round(x, places) - x) < 1e-12 and abs(round(y, places) - y) < 1e-12:
            return True
    return False


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same(spark_rows, duck_rows, columns=None):
    assert len(spark_rows) == len(duck_rows), f"row counts differ: spark {len(spark_rows)} duckdb {len(duck_rows)}"
    a = sorted(spark_rows, key=_sort_key)
    b = sorted(duck_rows, key=_sort_key)
    for i, (ra, rb) in enumerate(zip(a, b)):
        assert len(ra) == len(rb), f"column counts differ: {len(ra)} vs {len(rb)}"
        for j, (x, y) in enumerate(zip(ra, rb)):
            name = columns[j] if columns else j
            assert _close(x, y), f"row {i} column {name}: spark {x} duckdb {y}\n{ra}\n{rb}"
