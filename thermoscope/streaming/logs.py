"""Windowed log counts and alert rules evaluated continuously as lines arrive.

Lines are parsed with the batch parser, repeats within a file are dropped with
event-time-bounded state, and each windowed aggregate runs in append mode behind a
watermark: a window is emitted once, after the watermark passes its end, and lines up
to ``lateness`` behind the newest event time still count. Results go to Spark's file
sink, whose commit log makes restarts exactly-once.

A bounded run (``availableNow``) leaves the windows that the final watermark has not
closed in the state store. :func:`close_open_windows` completes such a run: it
computes exactly those windows from the source in batch and adds them, so the final
table equals the batch result over all lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thermoscope.operators.logs import field_text, is_error_line, parse_log_lines, parsed_lines, window_seconds
from thermoscope.sources.tables import stream_table
from thermoscope.storage import files

WINDOW_COLUMNS = ["window_start", "window_end"]


def stream_records(spark: SparkSession, lines_path: str, lateness: str = "30 minutes",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming log records with a watermark; a line repeated in one file counts once.

    The de-duplication state keys on the file, the event time and a SHA-256 digest of
    the line, so it holds 64 characters per line instead of lines that can run to
    kilobytes, and is dropped once the watermark passes.
    """
    lines = stream_table(spark, lines_path, "service_logs", max_files_per_trigger)
    return (parse_log_lines(lines).where(F.col("reason").isNull())
            .withColumn("_digest", F.sha2("raw", 256))
            .withWatermark("ts", lateness)
            .dropDuplicates(["file", "_digest", "ts"])
            .drop("_digest"))


def start_log_ingest(spark: SparkSession, lines: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start storing parsed lines of log files (:func:`thermoscope.sources.tables.stream_log_files`) under ``output``.

    A file arrives whole in one micro-batch, so repeats within it are dropped there without any state.
    Each micro-batch has a folder of its own, which a replay replaces: no line is lost or repeated.
    """
    fs, path = files(spark, output)
    fs.mkdirs(path)

    def store(batch: DataFrame, batch_id: int) -> None:
        parsed_lines(batch).write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    writer = lines.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "60 seconds"})).start()


def _windows(size: str):
    w = F.window("ts", size)
    return w, [F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end")]


def counts_frame(records: DataFrame, window: str = "5 minutes", field: str = "level") -> DataFrame:
    w, cols = _windows(window)
    return (records.groupBy(w, field_text(field).alias("group_value")).count()
            .select(*cols, "group_value", "count"))


def ratio_critical_frame(records: DataFrame, window: str = "5 minutes", error_ratio_threshold: float = 0.05,
                         critical_min: int = 1) -> DataFrame:
    """Fired ``error_ratio`` and ``critical`` rows per service and window."""
    w, cols = _windows(window)
    agg = (records.groupBy("service", w)
           .agg(F.count(F.lit(1)).alias("total"), F.count_if(is_error_line()).alias("errors"),
                F.count_if(F.col("level") == "CRITICAL").alias("critical")))
    fired = F.array(
        F.when(F.col("errors") / F.col("total") > error_ratio_threshold,
               F.struct(F.lit("error_ratio").alias("rule"), (F.col("errors") / F.col("total")).alias("value"))),
        F.when(F.col("critical") >= critical_min,
               F.struct(F.lit("critical").alias("rule"), F.col("critical").cast("double").alias("value"))),
    )
    return (agg.select("service", *cols, F.explode(F.filter(fired, lambda x: x.isNotNull())).alias("f"))
            .select(F.col("f.rule").alias("rule"), "service", *WINDOW_COLUMNS, F.col("f.value").alias("value")))


def traffic_frame(records: DataFrame, window: str = "1 minute", per_minute: float = 100.0) -> DataFrame:
    """Fired ``traffic`` rows: windows with more than ``per_minute`` records a minute."""
    w, cols = _windows(window)
    minutes = window_seconds(window) / 60.0
    return (records.groupBy("service", w).count()
            .select(F.lit("traffic").alias("rule"), "service", *cols, (F.col("count") / minutes).alias("value"))
            .where(F.col("value") > per_minute))


def _sink(frame: DataFrame, output: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = (frame.writeStream.format("parquet").outputMode("append")
              .option("path", output).option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or {"processingTime": "60 seconds"})).start()


def start_log_counts(spark: SparkSession, lines_path: str, output: str, checkpoint: str,
                     window: str = "5 minutes", field: str = "level", lateness: str = "30 minutes",
                     trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    records = stream_records(spark, lines_path, lateness, max_files_per_trigger)
    return _sink(counts_frame(records, window, field), output, checkpoint, trigger)


def start_log_alerts(spark: SparkSession, lines_path: str, output: str, checkpoint: str,
                     lateness: str = "30 minutes", trigger: dict | None = None,
                     max_files_per_trigger: int | None = None, error_ratio_threshold: float = 0.05,
                     critical_min: int = 1, traffic_per_minute: float = 100.0) -> list[StreamingQuery]:
    """Two queries: 5-minute error-share and critical rules, 1-minute traffic rule."""
    five = ratio_critical_frame(stream_records(spark, lines_path, lateness, max_files_per_trigger),
                                error_ratio_threshold=error_ratio_threshold, critical_min=critical_min)
    one = traffic_frame(stream_records(spark, lines_path, lateness, max_files_per_trigger), per_minute=traffic_per_minute)
    return [_sink(five, f"{output}/five_minute", f"{checkpoint}/five_minute", trigger),
            _sink(one, f"{output}/one_minute", f"{checkpoint}/one_minute", trigger)]


def final_watermark(query: StreamingQuery):
    """The event-time watermark a finished query reached, or None before any data."""
    progress = [p for p in query.recentProgress if p.get("eventTime", {}).get("watermark")]
    if not progress:
        return None
    return max(p["eventTime"]["watermark"] for p in progress)


def close_open_windows(emitted: DataFrame, batch_result: DataFrame, watermark: str | None) -> DataFrame:
    """Emitted windows plus the batch result's windows the watermark has not closed."""
    if watermark is None:
        return batch_result
    still_open = batch_result.where(F.col("window_end") > F.lit(watermark).cast("timestamp"))
    return emitted.unionByName(still_open)
