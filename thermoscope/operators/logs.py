"""Log analytics over JSON-lines service logs.

Lines are parsed once into typed records (:func:`parse_log_lines`); every query is a
function of the records. Time windows are Spark's ``window``: half-open, aligned to
the epoch, one shuffle per windowed aggregate. The same functions run on streaming
frames where the operation allows it (filters, windowed counts).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermoscope.functions.columns import is_finite, parse_number, parse_rfc3339, parse_whole_json, utc_date
from thermoscope.operators.joins import join_on_keys
from thermoscope.operators.quantiles import exact_quantile

# Known JSON fields and the record column each becomes.
FIELD_COLUMNS = [
    ("timestamp", "timestamp_text", T.StringType()),
    ("level", "level", T.StringType()),
    ("service", "service", T.StringType()),
    ("logger", "logger", T.StringType()),
    ("message", "message", T.StringType()),
    ("module", "module", T.StringType()),
    ("function", "function", T.StringType()),
    ("line", "line_no", T.IntegerType()),
    ("trace_id", "trace_id", T.StringType()),
    ("user", "user", T.StringType()),
    ("exception", "exception", T.StringType()),
    ("method", "method", T.StringType()),
    ("path", "request_path", T.StringType()),
    ("status_code", "status_code", T.IntegerType()),
    ("duration_ms", "duration_ms", T.DoubleType()),
    ("error_type", "error_type", T.StringType()),
]
NUMBER_SCHEMA = T.StructType([T.StructField(k, t) for k, _, t in FIELD_COLUMNS if t != T.StringType()])
KNOWN_KEYS = [k for k, _, _ in FIELD_COLUMNS]

RECORD_COLUMNS = ["file", "job", "ts", "level", "service", "logger", "message", "module", "function", "line_no",
                  "trace_id", "user", "exception", "method", "request_path", "status_code", "duration_ms",
                  "error_type", "extras", "raw"]

# What is stored of every distinct line: a record, or what is wrong with the line. The UTC ``date``
# is null for a rejected line.
STORED_SCHEMA = T.StructType(
    [T.StructField("file", T.StringType()), T.StructField("job", T.StringType()), T.StructField("ts", T.TimestampType())]
    + [T.StructField(c, t) for _, c, t in FIELD_COLUMNS if c != "timestamp_text"]
    + [T.StructField("extras", T.MapType(T.StringType(), T.StringType())), T.StructField("raw", T.StringType()),
       T.StructField("timestamp_text", T.StringType()), T.StructField("reason", T.StringType()),
       T.StructField("date", T.DateType())])

# Why a line is no record.
NOT_JSON_OBJECT = "not_json_object"
BAD_TIMESTAMP = "bad_timestamp"

# File-name prefixes that label a log file's job; anything else is the api.
JOB_PREFIXES = [("etl-", "etl"), ("stream-", "stream")]
DEFAULT_JOB = "api"

ERROR_MARK = "ERROR"


def job_label(path: Column | str) -> Column:
    name = F.regexp_extract(F.col(path) if isinstance(path, str) else path, r"([^/]*)$", 1)
    expr = None
    for prefix, job in JOB_PREFIXES:
        cond = name.startswith(prefix)
        expr = F.when(cond, F.lit(job)) if expr is None else expr.when(cond, F.lit(job))
    return expr.otherwise(F.lit(DEFAULT_JOB))


def _text_field(fields: str, key: str) -> Column:
    """A field's value if it is JSON text. Only texts that a number, list or object could have too are looked up again."""
    value = F.try_element_at(fields, F.lit(key))
    typed = F.try_variant_get(F.try_parse_json("raw"), f"$.{key}", "variant")
    return (F.when(~value.rlike(r"^(-?\d|[\[{]|true$|false$)"), value)
            .when(F.schema_of_variant(typed) == "STRING", value))


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Every line with its parse: record columns plus ``timestamp_text`` and ``reason``.

    ``reason`` is null for a record. Otherwise it is ``not_json_object`` (plain or cut text, another
    JSON value, text after the object) or ``bad_timestamp`` (no RFC 3339 text), and the record's own
    fields are null. A field of the wrong type is null. Works on streaming frames.
    """
    parsed = lines.select(F.col("path").alias("file"), F.col("line").alias("raw"), parse_whole_json("line", "map<string,string>").alias("_m"),
                          F.from_json("line", NUMBER_SCHEMA).alias("_n"))
    parsed = parsed.withColumn("ts", parse_rfc3339(F.try_element_at("_m", F.lit("timestamp"))))
    good = F.col("ts").isNotNull()
    reason = F.when(F.col("_m").isNull(), F.lit(NOT_JSON_OBJECT)).when(~good, F.lit(BAD_TIMESTAMP))

    def field(key: str, kind: T.DataType) -> Column:
        if kind == T.StringType():
            return _text_field("_m", key)
        number = F.col(f"_n.`{key}`")
        return F.when(is_finite(number), number) if kind == T.DoubleType() else number

    extras = F.transform_values(F.map_filter("_m", lambda k, v: ~k.isin(*KNOWN_KEYS)), lambda k, v: F.coalesce(v, F.lit("null")))
    return parsed.select(
        "file", job_label("file").alias("job"), "ts",
        *[F.when(good, field(k, t)).alias(c) for k, c, t in FIELD_COLUMNS if c != "timestamp_text"],
        F.when(good, extras).alias("extras"), "raw",
        F.when(good, F.try_element_at("_m", F.lit("timestamp"))).alias("timestamp_text"), reason.alias("reason"),
    )


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Every distinct line of a file once, as a record or with the reason against it.

    The repeat removal is a shuffle on ``(file, raw)``: hashing the whole line spreads
    even one very large file evenly over tasks.
    """
    return parse_log_lines(lines.dropDuplicates(["path", "line"]))


def log_records(lines: DataFrame) -> DataFrame:
    """Typed records of valid lines; a line repeated verbatim in one file counts once."""
    return parsed_lines(lines).where(F.col("reason").isNull()).drop("reason")


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Distinct lines that are not records, with their file and the reason."""
    return parsed_lines(lines).where(F.col("reason").isNotNull()).select("file", "raw", "reason")


def records_only(records: DataFrame) -> DataFrame:
    return records.select(*RECORD_COLUMNS)


def field_text(name: str) -> Column:
    """A record field as text: a record column or else an extras key; absent gives ``''``."""
    if name == "duration_ms":  # in plain notation, whole numbers without a fraction
        number = F.col(name)
        plain = F.regexp_replace(number.try_cast("decimal(38,18)").cast("string"), r"\.?0+$", "")
        value = F.coalesce(plain, number.cast("string"))
    elif name in set(RECORD_COLUMNS) - {"extras"}:
        value = F.col(name).cast("string")
    elif name == "path":
        value = F.col("request_path")
    else:
        value = F.try_element_at("extras", F.lit(name))
    return F.coalesce(value, F.lit(""))


def _within_days(records: DataFrame, start: Column, end: Column) -> DataFrame:
    """On stored records (partitioned by UTC ``date``), skip day folders outside ``[start, end]``."""
    if "date" not in records.columns:
        return records
    return records.where((F.col("date") >= utc_date(start)) & (F.col("date") <= utc_date(end)))


def _by_service(records: DataFrame, service: str | None) -> DataFrame:
    return records if service is None else records.where(F.col("service") == service)


def field_filter(records: DataFrame, tests: list[tuple[str, str, object]], service: str | None = None) -> DataFrame:
    """Records passing every ``(field, op, value)`` test.

    ``=``/``!=`` compare text exactly, ``=~``/``!~`` match the whole text against a
    regular expression, ``>``, ``>=``, ``<``, ``<=`` compare numbers (a non-number fails).
    """
    rows = _by_service(records, service)
    for field, op, value in tests:
        text = field_text(field)
        if op == "=":
            cond = text == F.lit(str(value))
        elif op == "!=":
            cond = text != F.lit(str(value))
        elif op in ("=~", "!~"):
            full = text.rlike(rf"\A(?:{value})\z")
            cond = full if op == "=~" else ~full
        elif op in (">", ">=", "<", "<="):
            num = parse_number(text)
            lit = F.lit(float(value))
            cond = {">": num > lit, ">=": num >= lit, "<": num < lit, "<=": num <= lit}[op]
            cond = F.coalesce(cond, F.lit(False))
        else:
            raise ValueError(f"unknown operator {op!r}")
        rows = rows.where(cond)
    return rows


def trace_lookup(records: DataFrame, trace_id: str) -> DataFrame:
    return (records.where(F.col("trace_id") == trace_id)
            .select("ts", "service", "level", "message", "method", "request_path", "status_code",
                    "duration_ms", "user")
            .orderBy("ts"))


def slow_requests(records: DataFrame, threshold_ms: float = 1000.0) -> DataFrame:
    return records.where(F.col("duration_ms") > threshold_ms).select(
        "ts", "service", "method", "request_path", "status_code", "duration_ms", "trace_id", "user")


def user_audit(records: DataFrame, user: str, as_of: str = "2026-02-01T00:00:00Z", hours: int = 24) -> DataFrame:
    end = F.lit(as_of).cast("timestamp")
    start = end - F.make_dt_interval(F.lit(0), F.lit(hours))
    return (_within_days(records, start, end)
            .where((F.col("user") == user) & (F.col("ts") >= start) & (F.col("ts") <= end))
            .select("ts", "service", "level", "message", "method", "request_path", "status_code", "trace_id")
            .orderBy("ts"))


def text_search(records: DataFrame, contains: list[str] = (), excludes: list[str] = (),
                pattern: str | None = None, service: str | None = None) -> DataFrame:
    """Records whose raw line contains all ``contains``, none of ``excludes`` and matches ``pattern``."""
    rows = _by_service(records, service)
    for text in contains:
        rows = rows.where(F.col("raw").contains(F.lit(text)))
    for text in excludes:
        rows = rows.where(~F.col("raw").contains(F.lit(text)))
    if pattern is not None:
        rows = rows.where(F.col("raw").rlike(pattern))
    return rows


def log_tail(records: DataFrame, service: str, start: str, end: str, limit: int = 100) -> DataFrame:
    """The newest ``limit`` records of a service in ``[start, end)``; ties by raw line."""
    lo, hi = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    return (_within_days(records, lo, hi)
            .where((F.col("service") == service) & (F.col("ts") >= lo) & (F.col("ts") < hi))
            .orderBy(F.col("ts").desc(), F.col("raw").asc()).limit(limit))


def _window(size: str, ts: str = "ts") -> Column:
    return F.window(ts, size)


def _window_cols() -> list[Column]:
    return [F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end")]


def _spread_window(size: str) -> list[Column]:
    w = _window(size)
    return [w["start"].alias("window_start"), w["end"].alias("window_end")]


def log_counts(records: DataFrame, window: str = "5 minutes", field: str | None = None,
               service: str | None = None) -> DataFrame:
    """Records per window and field value (``''`` when absent; null without a field)."""
    group = field_text(field) if field is not None else F.lit(None).cast("string")
    return (_by_service(records, service)
            .groupBy(_window(window), group.alias("group_value")).count()
            .select(*_window_cols(), "group_value", "count"))


def window_seconds(window: str) -> float:
    """Length in seconds of a window text such as ``'5 minutes'``."""
    amount, unit = window.split()
    scale = {"second": 1, "minute": 60, "hour": 3600, "day": 86400, "week": 604800}
    return float(amount) * scale[unit.rstrip("s").lower()]


def log_rate(records: DataFrame, window: str = "5 minutes", field: str | None = None,
             service: str | None = None, unit: str = "second") -> DataFrame:
    per = {"second": 1.0, "minute": 60.0}[unit]
    seconds = window_seconds(window)
    return log_counts(records, window, field, service).select(
        "window_start", "window_end", "group_value", (F.col("count") / seconds * per).alias("rate"))


def is_error_line(raw: str = "raw") -> Column:
    """An error line contains ``ERROR`` anywhere in its raw text, whatever its level."""
    return F.col(raw).contains(ERROR_MARK)


def error_ratio(records: DataFrame, window: str = "5 minutes", service: str | None = None) -> DataFrame:
    return (_by_service(records, service).groupBy(_window(window))
            .agg(F.count(F.lit(1)).alias("total"), F.count_if(is_error_line()).alias("errors"))
            .select(*_window_cols(), "total", "errors", (F.col("errors") / F.col("total")).alias("ratio")))


def error_volume(records: DataFrame, window_seconds: int = 300, slide_seconds: int = 60, per_second: float = 10.0) -> DataFrame:
    """Error lines per service in overlapping windows, and whether they come faster than ``per_second``.

    Windows start at every multiple of the slide. Lines are first counted in panes, the longest
    stretches of time that no window boundary cuts, and the windows add up panes. So each line is
    counted once, however many windows cover it.
    """
    pane = math.gcd(window_seconds, slide_seconds)
    panes = (records.where(is_error_line())
             .groupBy("service", (F.floor(F.unix_micros("ts") / F.lit(pane * 1_000_000)) * pane).alias("_pane")).count())
    first = F.floor((F.col("_pane") - window_seconds) / F.lit(slide_seconds)) + 1
    last = F.floor(F.col("_pane") / F.lit(slide_seconds))
    starts = F.when(first <= last, F.sequence(first, last))
    rate = F.col("errors") / F.lit(float(window_seconds))
    start = F.col("_window") * slide_seconds
    return (panes.select("service", "count", F.explode(starts).alias("_window"))
            .groupBy("service", "_window").agg(F.sum("count").alias("errors"))
            .select("service", F.timestamp_seconds(start).alias("window_start"),
                    F.timestamp_seconds(start + window_seconds).alias("window_end"),
                    "errors", rate.alias("errors_per_second"), (rate > per_second).alias("alert")))


def endpoint_health(records: DataFrame, q: float = 0.95) -> DataFrame:
    """Per day and endpoint: finished requests, failures, rejections, users and durations.

    A finished request has a method, a path and a duration. It failed with an error type or a status
    of 500 or more; else it was rejected with a status of 400 to 499.
    """
    keys = ["date", "service", "method", "request_path"]
    done = (records.where(F.col("method").isNotNull() & F.col("request_path").isNotNull() & F.col("duration_ms").isNotNull())
            .withColumn("date", utc_date("ts")))
    failed = F.col("error_type").isNotNull() | F.coalesce(F.col("status_code") >= 500, F.lit(False))
    counts = done.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(failed).alias("failed"),
        F.count_if(~failed & F.col("status_code").between(400, 499)).alias("rejected"),
        F.count_distinct("user").alias("users"), F.avg("duration_ms").alias("avg_duration_ms"))
    slow = exact_quantile(done, keys, "duration_ms", q).withColumnRenamed("quantile", "p95_duration_ms")
    return join_on_keys(counts, slow, keys)


def request_traces(records: DataFrame) -> DataFrame:
    """Each traced call rebuilt from its lines: span, errors, who and what took part, requests left unanswered.

    A record with a method and a path tells of a request's end if it has a duration, else of its
    arrival. Arrivals are set against ends per method and path. Both steps combine before they
    shuffle, so a trace with very many lines is never held in one place.
    """
    request = F.col("method").isNotNull() & F.col("request_path").isNotNull()
    end = request & F.col("duration_ms").isNotNull()
    failed = end & (F.col("error_type").isNotNull() | F.coalesce(F.col("status_code") >= 500, F.lit(False)))
    parts = (records.where(F.col("trace_id") != "")
             .groupBy("trace_id", F.when(request, F.struct("method", "request_path")).alias("_request"))
             .agg(F.min("ts").alias("_from"), F.max("ts").alias("_to"), F.count(F.lit(1)).alias("_records"),
                  F.count_if(F.col("level").isin("ERROR", "CRITICAL")).alias("_errors"),
                  F.collect_set("service").alias("_services"), F.collect_set("user").alias("_users"),
                  F.count_if(end).alias("_ends"), F.count_if(failed).alias("_failed"), F.count_if(request & ~end).alias("_arrivals")))
    names = lambda lists: F.array_sort(F.array_distinct(F.flatten(F.collect_list(lists))))
    return (parts.groupBy("trace_id")
            .agg(F.min("_from").alias("started_at"), F.max("_to").alias("last_seen_at"),
                 F.sum("_records").alias("records"), F.sum("_errors").alias("errors"),
                 names("_services").alias("services"), names("_users").alias("users"),
                 F.sum("_ends").alias("finished"), F.sum("_failed").alias("failed"),
                 F.sum(F.greatest(F.lit(0), F.col("_arrivals") - F.col("_ends"))).alias("unanswered"))
            .select("trace_id", "started_at", "last_seen_at",
                    ((F.unix_micros("last_seen_at") - F.unix_micros("started_at")) / 1000.0).alias("elapsed_ms"),
                    "records", "errors", "services", "users", "finished", "failed", "unanswered"))


def top_errors(records: DataFrame, window: str = "1 hour", k: int = 5, service: str | None = None) -> DataFrame:
    """The ``k`` most frequent error messages per window (ties: message ascending, nulls last)."""
    counts = (_by_service(records, service).where(is_error_line())
              .groupBy(_window(window), "message").count())
    w = Window.partitionBy("window").orderBy(F.desc("count"), F.col("message").asc_nulls_last())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select(*_window_cols(), "message", "count", "rank"))


def latency(records: DataFrame, window: str = "5 minutes", q: float = 0.95, service: str | None = None) -> DataFrame:
    """Exact mean and q-quantile (linear interpolation) of ``duration_ms`` per window."""
    timed = _by_service(records, service).where(F.col("duration_ms").isNotNull()).select(*_spread_window(window), "duration_ms")
    keys = ["window_start", "window_end"]
    means = timed.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg("duration_ms").alias("avg_duration_ms"))
    slow = exact_quantile(timed, keys, "duration_ms", q).withColumnRenamed("quantile", "p95_duration_ms")
    return join_on_keys(means, slow, keys).select(*keys, "n", "avg_duration_ms", "p95_duration_ms")


def latency_approx(records: DataFrame, window: str = "5 minutes", q: float = 0.95, service: str | None = None,
                   grid: int = 400, accuracy: int = 10000) -> DataFrame:
    """Mean and an approximate interpolated q-quantile per window from a bounded sketch.

    ``percentile_approx`` returns order statistics at ``grid + 1`` evenly spaced ranks;
    the two ranks around ``q (n - 1)`` are read from them and interpolated linearly.
    For windows of at most ``grid / 2`` values every rank is hit exactly (each grid
    point used lies strictly inside its rank's interval), so the result is the exact
    quantile; above that the rank error stays near ``n / grid``. Memory per window is
    the sketch, never the window's values.
    """
    # One SQL literal array (a single expression, folded at analysis) instead of grid + 1 columns.
    levels = F.expr("array(" + ", ".join(f"{j}D / {int(grid)}" for j in range(int(grid) + 1)) + ")")
    agg = (_by_service(records, service).where(F.col("duration_ms").isNotNull())
           .groupBy(_window(window))
           .agg(F.count(F.lit(1)).alias("n"), F.avg("duration_ms").alias("avg_duration_ms"),
                F.percentile_approx("duration_ms", levels, accuracy).alias("_grid")))
    n = F.col("n").cast("double")
    h = F.lit(q) * (n - 1)
    lo = F.floor(h)
    hi = F.least(lo + 1, n - 1)

    def at(rank: Column) -> Column:
        j = F.least(F.floor((rank + 0.5) * grid / n), F.lit(grid)).cast("int")
        return F.get(F.col("_grid"), j)

    value = at(lo) + (h - lo) * (at(hi) - at(lo))
    return agg.select(*_window_cols(), "n", "avg_duration_ms", value.alias("p95_duration_ms"))


def period_offset(records: DataFrame, service: str | None = None) -> DataFrame:
    """Records per UTC day beside the day before's count (null when that day has none)."""
    daily = _by_service(records, service).groupBy(utc_date("ts").alias("day")).count()
    prev = daily.select(F.date_add("day", 1).alias("day"), F.col("count").alias("previous_count"))
    return daily.join(prev, on="day", how="left").select("day", "count", "previous_count")


def alerts(records: DataFrame, error_ratio_threshold: float = 0.05, critical_min: int = 1,
           traffic_per_minute: float = 100.0, ratio_window: str = "5 minutes",
           traffic_window: str = "1 minute") -> DataFrame:
    """Fired alert windows per service: error share, critical records, traffic spikes."""
    five = (records.groupBy("service", _window(ratio_window))
            .agg(F.count(F.lit(1)).alias("total"), F.count_if(is_error_line()).alias("errors"),
                 F.count_if(F.col("level") == "CRITICAL").alias("critical")))
    ratio = five.select(F.lit("error_ratio").alias("rule"), "service", *_window_cols(),
                        (F.col("errors") / F.col("total")).alias("value")).where(F.col("value") > error_ratio_threshold)
    crit = five.where(F.col("critical") >= critical_min).select(
        F.lit("critical").alias("rule"), "service", *_window_cols(), F.col("critical").cast("double").alias("value"))
    minutes = window_seconds(traffic_window) / 60.0
    traffic = (records.groupBy("service", _window(traffic_window)).count()
               .select(F.lit("traffic").alias("rule"), "service", *_window_cols(),
                       (F.col("count") / minutes).alias("value"))
               .where(F.col("value") > traffic_per_minute))
    return ratio.unionByName(crit).unionByName(traffic)


def silence(records: DataFrame, gap_seconds: float = 120.0) -> DataFrame:
    """Gaps longer than ``gap_seconds`` between consecutive records of each service.

    Time is cut into buckets ``gap_seconds`` long. Two records in one bucket are less
    than the gap apart, so a qualifying gap always runs from the last record of one
    non-empty bucket to the first record of the next. Only each bucket's first and
    last instants are kept (a map-side combined aggregate), and one ordered pass over
    a service's non-empty buckets finds the gaps: its size depends on the time span,
    not on how many records a busy service writes.
    """
    bucket_us = int(gap_seconds * 1_000_000)
    edges = (records.where(F.col("ts").isNotNull())
             .groupBy("service", F.floor(F.unix_micros("ts") / F.lit(bucket_us)).alias("_bucket"))
             .agg(F.min("ts").alias("_first"), F.max("ts").alias("_last")))
    w = Window.partitionBy("service").orderBy("_bucket")
    gaps = edges.select("service", F.lag("_last").over(w).alias("last_seen"), F.col("_first").alias("next_seen"))
    secs = (F.unix_micros("next_seen") - F.unix_micros("last_seen")) / 1e6
    return (gaps.where(F.col("last_seen").isNotNull())
            .select("service", "last_seen", "next_seen", secs.alias("silent_seconds"))
            .where(F.col("silent_seconds") > gap_seconds))


def format_lines(records: DataFrame) -> DataFrame:
    """``<timestamp as written> - <user>: <message>``, absent parts as empty text."""
    return records.select("ts", F.concat(
        F.col("timestamp_text"), F.lit(" - "), F.coalesce("user", F.lit("")), F.lit(": "),
        F.coalesce("message", F.lit(""))).alias("text"))


def distinct_series(records: DataFrame, window: str = "5 minutes") -> DataFrame:
    """Distinct field sets (all top-level keys with their values) per window and user.

    A field set is the line as JSON with its keys in order, so two lines with the same
    fields in another key order count once, and the text "5" differs from the number 5.
    A line that names a key twice counts as written.
    """
    fields = F.coalesce(F.to_json(F.try_parse_json("raw")), "raw")
    return (records.groupBy(_window(window), F.coalesce("user", F.lit("")).alias("user"))
            .agg(F.count_distinct(fields).alias("series"))
            .select(*_window_cols(), "user", "series"))


def label_values(records: DataFrame, field: str, service: str | None = None) -> DataFrame:
    """Distinct non-empty text values of a field, sorted."""
    v = field_text(field)
    return (_by_service(records, service).select(v.alias("value")).where(F.col("value") != "")
            .distinct().orderBy("value"))


def retention(records: DataFrame, as_of: str = "2026-02-01T00:00:00Z", hours: int = 168) -> DataFrame:
    """Records with ``ts >= as_of - hours``."""
    start = F.lit(as_of).cast("timestamp") - F.make_dt_interval(F.lit(0), F.lit(hours))
    if "date" in records.columns:
        records = records.where(F.col("date") >= utc_date(start))
    return records.where(F.col("ts") >= start)


def write_lines(parsed: DataFrame, path: str) -> None:
    """Store parsed lines partitioned by UTC event day (``date``); rejected lines have a folder of their own.

    ``rebalance`` on the day lets adaptive execution split a busy day over several
    write tasks and merge quiet ones, so files stay near the target size.
    """
    (parsed.withColumn("date", utc_date("ts"))
     .hint("rebalance", "date")
     .sortWithinPartitions("date", "service", "ts")
     .write.mode("overwrite").partitionBy("date").parquet(path))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every stored line: records and rejected ones."""
    return spark.read.schema(STORED_SCHEMA).option("basePath", path).parquet(path)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Stored records (with ``timestamp_text`` and the UTC ``date`` partition column).

    Time-range queries use ``date`` to skip whole day folders.
    """
    return read_lines(spark, path).where(F.col("date").isNotNull()).drop("reason")


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Stored lines that are not records: file, raw and reason."""
    return read_lines(spark, path).where(F.col("date").isNull()).select("file", "raw", "reason")
