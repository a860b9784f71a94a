"""Runnable log jobs: each takes a session and the folder holding ``service_logs``.

:func:`log_ingest` is the ingestion job (parse, quarantine, store by UTC day); the
other jobs are queries over the stored records, as dashboards read them:
:func:`records` ingests once per input snapshot (the input files' sizes and
modification times) and reuses the stored records while the input is unchanged. Parameters default to what the
dashboards ask for; jobs that need one subject (a trace, a user) take it as an
argument, and pick a busy one from the data when none is given.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoscope.operators import logs
from thermoscope.sources.tables import read_table, table_path
from thermoscope.storage import replace_copy, run_dir, stored_once

def parsed_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parsed, de-duplicated records with ``timestamp_text``, straight from the raw lines (lazy)."""
    return logs.log_records(read_table(spark, source_dir, "service_logs"))


def stored_lines(spark: SparkSession, source_dir: str) -> str:
    """Where the parsed lines of the current input are stored; ingested on first use and then reused."""
    return stored_once(spark, "logs", [table_path(source_dir, "service_logs")], lambda: store_lines(spark, source_dir, "served_log_lines"))


def records(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored records for the current input."""
    return logs.read_records(spark, stored_lines(spark, source_dir))


def store_lines(spark: SparkSession, source_dir: str, table: str = "log_lines") -> str:
    """Parse every distinct line once; records are stored by UTC event day, rejected lines beside them."""
    path = f"{run_dir(spark, 'logs')}/lines"
    logs.write_lines(logs.parsed_lines(read_table(spark, source_dir, "service_logs")), path)
    return replace_copy(spark, table, source_dir, path)


def log_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ingestion job; returns the stored records."""
    return logs.records_only(logs.read_records(spark, store_lines(spark, source_dir)))


def log_ingest_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """The lines that ingestion rejected, with file, raw line and reason."""
    return logs.read_quarantine(spark, stored_lines(spark, source_dir))


def log_error_volume(spark: SparkSession, source_dir: str, window_seconds: int = 300, slide_seconds: int = 60,
                     per_second: float = 10.0) -> DataFrame:
    """Error lines per second and service over overlapping windows, with the alert threshold applied."""
    return logs.error_volume(records(spark, source_dir), window_seconds, slide_seconds, per_second)


def endpoint_health(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day and endpoint: how often it was used, failed, was refused, and how long it took."""
    return logs.endpoint_health(records(spark, source_dir))


def request_traces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every traced call with its span, errors, services, users and unanswered requests."""
    return logs.request_traces(records(spark, source_dir))


def log_field_filter(spark: SparkSession, source_dir: str, tests=None, service: str | None = "climate-api") -> DataFrame:
    """Records passing chained field tests (defaults: failed GET requests to data routes)."""
    tests = tests if tests is not None else [("status_code", ">=", 400), ("method", "=", "GET"),
                                             ("request_path", "=~", "/(data|stats).*")]
    return logs.records_only(logs.field_filter(records(spark, source_dir), tests, service))


def _busiest(rows: DataFrame, column: str) -> str | None:
    top = (rows.where(F.col(column).isNotNull()).groupBy(column).count()
           .orderBy(F.desc("count"), column).limit(1).collect())
    return top[0][column] if top else None


def trace_lookup(spark: SparkSession, source_dir: str, trace_id: str | None = None) -> DataFrame:
    """Every record of one trace, in time order (busiest trace by default)."""
    rows = records(spark, source_dir)
    return logs.trace_lookup(rows, trace_id or _busiest(rows, "trace_id"))


def slow_requests(spark: SparkSession, source_dir: str, threshold_ms: float = 1000.0) -> DataFrame:
    """Requests slower than the threshold, with route, status, user and trace."""
    return logs.slow_requests(records(spark, source_dir), threshold_ms)


def user_audit(spark: SparkSession, source_dir: str, user: str = "Admin User",
               as_of: str = "2026-02-01T00:00:00Z") -> DataFrame:
    """One user's records in the trailing day before ``as_of``."""
    return logs.user_audit(records(spark, source_dir), user, as_of)


def log_text_search(spark: SparkSession, source_dir: str, contains=("GET",), excludes=("DEBUG",),
                    pattern: str | None = r'"status_code": 4\d\d', service: str | None = None) -> DataFrame:
    """Records whose raw line contains, excludes or matches the given texts."""
    return logs.records_only(logs.text_search(records(spark, source_dir), list(contains), list(excludes),
                                              pattern, service))


def log_tail(spark: SparkSession, source_dir: str, service: str = "climate-api",
             start: str = "2026-01-18T00:00:00Z", end: str = "2026-01-19T00:00:00Z", limit: int = 100) -> DataFrame:
    """The newest records of one service within a time range."""
    return logs.records_only(logs.log_tail(records(spark, source_dir), service, start, end, limit))


def log_counts(spark: SparkSession, source_dir: str, window: str = "5 minutes", field: str | None = "level",
               service: str | None = None) -> DataFrame:
    """Records per window and field value."""
    return logs.log_counts(records(spark, source_dir), window, field, service)


def log_rate(spark: SparkSession, source_dir: str, window: str = "5 minutes", field: str | None = "level",
             service: str | None = None, unit: str = "second") -> DataFrame:
    """Records per second (or minute) per window and field value."""
    return logs.log_rate(records(spark, source_dir), window, field, service, unit)


def log_error_ratio(spark: SparkSession, source_dir: str, window: str = "5 minutes",
                    service: str | None = None) -> DataFrame:
    """Share of error lines per window."""
    return logs.error_ratio(records(spark, source_dir), window, service)


def log_top_errors(spark: SparkSession, source_dir: str, window: str = "1 hour", k: int = 5,
                   service: str | None = None) -> DataFrame:
    """The most frequent error messages per window."""
    return logs.top_errors(records(spark, source_dir), window, k, service)


def log_latency(spark: SparkSession, source_dir: str, window: str = "5 minutes",
                q: float = 0.95, service: str | None = None) -> DataFrame:
    """Mean and exact 95th-percentile request duration per window."""
    return logs.latency(records(spark, source_dir), window, q, service)


def log_latency_approx(spark: SparkSession, source_dir: str, window: str = "5 minutes",
                       q: float = 0.95, service: str | None = None) -> DataFrame:
    """Mean and sketch-based 95th-percentile request duration per window."""
    return logs.latency_approx(records(spark, source_dir), window, q, service)


def log_period_offset(spark: SparkSession, source_dir: str, service: str | None = None) -> DataFrame:
    """Each day's record count beside the previous day's."""
    return logs.period_offset(records(spark, source_dir), service)


def log_alerts(spark: SparkSession, source_dir: str, error_ratio_threshold: float = 0.05,
               critical_min: int = 1, traffic_per_minute: float = 100.0) -> DataFrame:
    """Fired alert windows per service: error share, critical records, traffic spikes."""
    return logs.alerts(records(spark, source_dir), error_ratio_threshold, critical_min, traffic_per_minute)


def log_silence(spark: SparkSession, source_dir: str, gap_seconds: float = 120.0) -> DataFrame:
    """Periods longer than the gap in which a service logged nothing."""
    return logs.silence(records(spark, source_dir), gap_seconds)


def log_format(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each record rendered as one readable line."""
    return logs.format_lines(records(spark, source_dir))


def log_distinct_series(spark: SparkSession, source_dir: str, window: str = "5 minutes") -> DataFrame:
    """Distinct field combinations per user and window."""
    return logs.distinct_series(records(spark, source_dir), window)


def log_label_values(spark: SparkSession, source_dir: str, field: str = "user",
                     service: str | None = None) -> DataFrame:
    """Distinct non-empty values of one field."""
    return logs.label_values(records(spark, source_dir), field, service)


def log_retention(spark: SparkSession, source_dir: str, as_of: str = "2026-02-01T00:00:00Z",
                  hours: int = 168) -> DataFrame:
    """Ingest, drop the stored day partitions wholly older than the period, return what is kept."""
    path = store_lines(spark, source_dir)
    _drop_expired_days(spark, path, as_of, hours)
    kept = logs.read_records(spark, path)
    return logs.records_only(logs.retention(kept, as_of, hours))


def _drop_expired_days(spark: SparkSession, records_path: str, as_of: str, hours: int) -> list[str]:
    """Delete the ``date=`` folders of a records table this run wrote that end before the cutoff.

    A day folder is removed only when the whole day lies before ``as_of - hours``.
    Only metadata is listed on the driver; no data passes through it.
    """
    cutoff = dt.datetime.fromisoformat(as_of.replace("Z", "+00:00")) - dt.timedelta(hours=hours)
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(records_path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    removed = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith("date=")):
            continue
        if name.endswith("__HIVE_DEFAULT_PARTITION__"):  # rejected lines have no event day
            continue
        day = dt.date.fromisoformat(name[len("date="):])
        day_end = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), tzinfo=dt.timezone.utc)
        if day_end <= cutoff:
            fs.delete(status.getPath(), True)
            removed.append(name)
    return removed
