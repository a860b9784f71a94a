"""Continuous scoring of weather polls and decoding of landed forecast responses.

Live scoring runs each micro-batch through the batch scoring function (exact grid
nearest-station match) inside ``foreachBatch``. Each batch has a folder of its own in the
live history, so a batch replayed after a failure rewrites exactly its own folder: a
restart neither loses nor repeats rows. :func:`compact_live_history` merges the folders of
finished batches while the stream goes on writing new ones. The station table is read from
storage, written once before the stream starts, so no micro-batch recomputes the history.

Forecast decoding is stateless, so it uses Spark's file sink directly (exactly-once
through the sink's own commit log), with rejected responses landed by a second query.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from thermoscope.operators.live import (
    LIVE_HISTORY_COLUMNS,
    MONTHLY_COLUMNS,
    PLACE,
    anomaly_episodes,
    daily_parts,
    daily_weather,
    forecast_poll_records,
    rejected_forecasts,
    score_polls,
    score_polls_by_month,
)
from thermoscope.operators.joins import join_on_keys
from thermoscope.sources.tables import WEATHER_POLLS_SCHEMA, stream_table
from thermoscope.storage import discard, files, path_exists, read_by, write_by

# Declared, since a table without rows has no file to take the types from.
def _schema(names: list[str]) -> T.StructType:
    kinds = {"date": T.DateType(), "month": T.IntegerType(), "timestamp": T.TimestampType(), "is_anomaly": T.BooleanType()}
    texts = ("City", "Country", "anomaly_status", "location_name")
    return T.StructType([T.StructField(n, kinds.get(n, T.StringType() if n in texts else T.DoubleType())) for n in names])


LIVE_SCHEMA = _schema(LIVE_HISTORY_COLUMNS)
MONTHLY_SCHEMA = _schema(MONTHLY_COLUMNS)
COUNTS_SCHEMA = "scored long, anomalous long, batch_id int"

# The folders that make up a live table: a batch each, or all batches up to a number.
BATCH, MERGED = "part=batch-", "part=merged-"


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"processingTime": "60 seconds"}))


def start_live_scoring(
    spark: SparkSession,
    polls_path: str,
    stations: DataFrame,
    output: str,
    checkpoint: str,
    counts_output: str | None = None,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    threshold: float = 2.0,
    months: DataFrame | None = None,
) -> StreamingQuery:
    """Start scoring polls as they land; appends to the live table at ``output``.

    ``stations`` should be a stored table (see :func:`thermoscope.operators.live.stations_with_coordinates`).
    With ``months``, a stored :func:`thermoscope.operators.live.month_baseline`, polls are scored against
    the same calendar month instead of all years' means. When ``counts_output`` is given, each
    micro-batch also records how many polls it scored and how many were anomalous.
    """
    polls = stream_table(spark, polls_path, "weather_polls", max_files_per_trigger)
    for folder in filter(None, (output, counts_output)):  # readable before the first poll arrives
        fs, path = files(spark, folder)
        fs.mkdirs(path)

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        write_scored_batch(batch, batch_id, stations, output, counts_output, threshold, months)

    writer = polls.writeStream.foreachBatch(score_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def write_scored_batch(batch: DataFrame, batch_id: int, stations: DataFrame, output: str,
                       counts_output: str | None = None, threshold: float = 2.0, months: DataFrame | None = None) -> None:
    """Score one micro-batch and write it to a folder of its own, by country.

    Writing the same batch again (a replay after a failure) replaces that folder, so the
    table holds every poll exactly once. Empty batches write nothing.
    """
    if batch.isEmpty():
        return
    scored = (score_polls(batch, stations, threshold, materialize=False) if months is None
              else score_polls_by_month(batch, stations, months, threshold))
    folder = f"{output}/{BATCH}{batch_id}"
    # A task sorts what it writes by country: evened out first, it holds no more than a partition of usual size.
    write_by(scored.hint("rebalance", "Country"), "Country", folder)
    if counts_output is not None:
        stored = _read(batch.sparkSession, output, [folder], LIVE_SCHEMA if months is None else MONTHLY_SCHEMA)
        counts = stored.agg(F.count(F.lit(1)).alias("scored"), F.count_if("is_anomaly").alias("anomalous"))
        counts.write.mode("overwrite").parquet(f"{counts_output}/batch_id={batch_id}")


def _finished(spark: SparkSession, path: str) -> tuple[int, int, list[str]]:
    """The last merged and the last written batch (-1: none), and the folders that hold the table."""
    fs, root = files(spark, path)
    names = [f.getPath().getName() for f in fs.listStatus(root)]
    merged, batches = ({int(n[len(kind):]): f"{path}/{n}" for n in names if n.startswith(kind) and path_exists(spark, f"{path}/{n}/_SUCCESS")}
                       for kind in (MERGED, BATCH))
    upto = max(merged, default=-1)
    later = [folder for n, folder in sorted(batches.items()) if n > upto]
    return upto, max(batches, default=-1), ([merged[upto]] if merged else []) + later


def _read(spark: SparkSession, path: str, folders: list[str], schema: T.StructType) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    return read_by(spark, schema, "Country", *folders, base=path).select(*schema.names)


def read_live_history(spark: SparkSession, path: str, schema: T.StructType = LIVE_SCHEMA) -> DataFrame:
    """A live table with its published columns: what was merged last, and all later batches."""
    return _read(spark, path, _finished(spark, path)[2], schema)


def compact_live_history(spark: SparkSession, path: str, schema: T.StructType = LIVE_SCHEMA) -> int:
    """Merge a live table's files into few large ones per country; returns how many folders they replace.

    All finished batches are written anew, aside, and the result takes its place by a single
    rename. Readers then see the merged files instead of the batches they cover, and a run that
    breaks off before changes nothing. The stream may write new batches all the while. A covered
    batch that is replayed stays covered, since it has the same rows. Replaced folders are removed
    if this process wrote them; others are ignored from then on.
    """
    upto, newest, folders = _finished(spark, path)
    if newest <= upto:
        return 0
    aside = f"{path}/_merging_{uuid.uuid4().hex}"  # readers skip names that begin with an underscore
    rows = _read(spark, path, folders, schema).hint("rebalance", "Country")
    write_by(rows.sortWithinPartitions("Country", "location_name", "timestamp"), "Country", aside)
    fs, source = files(spark, aside)
    if not fs.rename(source, files(spark, f"{path}/{MERGED}{newest}")[1]):
        raise RuntimeError(f"the merged files in {aside} could not take their place")
    for folder in folders:
        discard(spark, folder)
    return len(folders)


def start_anomaly_episodes(spark: SparkSession, polls_path: str, stations: DataFrame, months: DataFrame, output: str,
                           checkpoint: str, trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start keeping the episodes of unusual weather under ``output`` right as polls arrive, however late.

    Each micro-batch adds its scored polls to a live table, and takes the episodes of the places it
    has polls of anew from there. They replace those places' earlier episodes; no other place is touched.
    """
    polls = stream_table(spark, polls_path, "weather_polls", max_files_per_trigger)
    readings, episodes = f"{output}/readings", f"{output}/episodes"
    for folder in (readings, episodes):
        fs, path = files(spark, folder)
        fs.mkdirs(path)

    def correct(batch: DataFrame, batch_id: int) -> None:
        write_scored_batch(batch, batch_id, stations, readings, months=months)
        place = [F.col("latitude").alias("latitude_numeric"), F.col("longitude").alias("longitude_numeric")]
        met = batch.select("location_name", *place).distinct()
        known = read_live_history(batch.sparkSession, readings, MONTHLY_SCHEMA)
        found = anomaly_episodes(join_on_keys(known, met, met.columns))
        # A place without episodes left has a row of its own, so that its earlier ones don't stay.
        bare = met.toDF(*PLACE).withColumns({f.name: F.lit(None).cast(f.dataType) for f in found.schema if f.name not in PLACE})
        found.unionByName(bare).write.mode("overwrite").parquet(f"{episodes}/batch_id={batch_id}")

    return _trigger(polls.writeStream.foreachBatch(correct).option("checkpointLocation", checkpoint), trigger).start()


def read_anomaly_episodes(spark: SparkSession, output: str) -> DataFrame:
    """Every place's episodes as its latest polls left them."""
    schema = anomaly_episodes(spark.createDataFrame([], MONTHLY_SCHEMA)).schema.add("batch_id", T.IntegerType())
    stored = spark.read.schema(schema).parquet(f"{output}/episodes")
    newest = stored.groupBy(*PLACE).agg(F.max("batch_id").alias("batch_id"))
    return join_on_keys(stored, newest, [*PLACE, "batch_id"]).where(F.col("started_at").isNotNull()).drop("batch_id")


def start_daily_weather(spark: SparkSession, polls_path: str, output: str, checkpoint: str, trigger: dict | None = None,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start adding polls to the daily weather at ``output``, however late they come.

    A poll delivered again is recognised whenever that happens: the stream's state keeps every poll's
    digest. Each micro-batch stores the counts, sums and extremes of its own polls in a folder of its
    own, which a replay replaces; :func:`read_daily_weather` puts them together.
    """
    polls = stream_table(spark, polls_path, "weather_polls", max_files_per_trigger)
    fs, path = files(spark, output)
    fs.mkdirs(path)
    # -0.0 + 0.0 is 0.0: equal numbers have equal digests.
    values = F.struct(*[F.col(f.name) + 0.0 if f.dataType == T.DoubleType() else F.col(f.name) for f in polls.schema])
    once = polls.withColumn("_digest", F.sha2(F.to_json(values), 256)).dropDuplicates(["_digest"]).drop("_digest")

    def add(batch: DataFrame, batch_id: int) -> None:
        daily_parts(batch).write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    return _trigger(once.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint), trigger).start()


def read_daily_weather(spark: SparkSession, path: str) -> DataFrame:
    """One weather record per place and day over all polls that have arrived."""
    schema = daily_parts(spark.createDataFrame([], WEATHER_POLLS_SCHEMA)).schema
    return daily_weather(spark.read.schema(schema).parquet(path))


def start_forecast_polls(
    spark: SparkSession,
    payloads_path: str,
    output: str,
    rejects_output: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Decode landed responses into poll records; failed ones go to ``rejects_output``."""
    payloads = stream_table(spark, payloads_path, "forecast_payloads", max_files_per_trigger)
    good = (forecast_poll_records(payloads).writeStream.format("parquet").outputMode("append")
            .option("path", output).option("checkpointLocation", f"{checkpoint}/polls"))
    bad = (rejected_forecasts(payloads).writeStream.format("parquet").outputMode("append")
           .option("path", rejects_output).option("checkpointLocation", f"{checkpoint}/rejects"))
    return [_trigger(good, trigger).start(), _trigger(bad, trigger).start()]
