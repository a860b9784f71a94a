"""The stored history kept right as new deliveries of monthly temperatures arrive.

Sums and counts per station and year are all that a new month changes. They are stored per
delivery. A delivery's countries are then scored anew from the sums of all deliveries; the stored
files of other countries stay as they are. Each delivery has folders of its own, which a replay after
a failure replaces, and a folder counts only once it is complete: readers see the history before or
after a delivery, never a mixture.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from thermoscope.operators.history import HISTORY_COLUMNS, HISTORY_SCHEMA, STATION_KEYS, clean_monthly, score_yearly, with_coordinates
from thermoscope.operators.joins import join_on_keys
from thermoscope.sources.tables import stream_table
from thermoscope.storage import files, path_exists, read_by, write_by

SUMS_SCHEMA = T.StructType([T.StructField("year", T.IntegerType()), *[T.StructField(k, T.StringType()) for k in STATION_KEYS],
                            T.StructField("total", T.DoubleType()), T.StructField("months_count", T.LongType())])


def _deliveries(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of all complete deliveries under ``path``, with the ``delivery`` of each."""
    fs, root = files(spark, path)
    names = [f.getPath().getName() for f in fs.listStatus(root)]
    complete = [f"{path}/{n}" for n in names if path_exists(spark, f"{path}/{n}/_SUCCESS")]
    if not complete:
        return spark.createDataFrame([], T.StructType([*schema.fields, T.StructField("delivery", T.IntegerType())]))
    return read_by(spark, schema, "Country", *complete, base=path).withColumn("delivery", F.col("delivery").cast("int"))


def add_delivery(rows: DataFrame, delivery: int, output: str, min_rows: int = 6) -> None:
    """Take one delivery of monthly rows into the history under ``output``; the same one again changes nothing."""
    spark = rows.sparkSession
    sums = clean_monthly(rows).groupBy("year", *STATION_KEYS).agg(F.sum("AverageTemperature").alias("total"), F.count(F.lit(1)).alias("months_count"))
    write_by(sums, "Country", f"{output}/sums/delivery={delivery}")
    known = _deliveries(spark, f"{output}/sums", SUMS_SCHEMA).where(F.col("delivery") <= delivery)
    touched = known.where(F.col("delivery") == delivery).select("Country").distinct()
    yearly = (join_on_keys(known, touched, ["Country"]).groupBy("year", *STATION_KEYS)
              .agg((F.sum("total") / F.sum("months_count")).alias("temperature"), F.sum("months_count").alias("months_count"))
              .where(F.col("months_count") >= min_rows))
    history = score_yearly(with_coordinates(yearly))
    write_by(history.hint("rebalance", "Country"), "Country", f"{output}/history/delivery={delivery}")


def start_history_refresh(spark: SparkSession, months_path: str, output: str, checkpoint: str, trigger: dict | None = None,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start taking deliveries of monthly rows, as files under ``months_path``, into the history under ``output``."""
    months = stream_table(spark, months_path, "station_months", max_files_per_trigger)
    for folder in ("sums", "history"):
        fs, path = files(spark, f"{output}/{folder}")
        fs.mkdirs(path)
    writer = months.writeStream.foreachBatch(lambda rows, delivery: add_delivery(rows, delivery, output))
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "60 seconds"})).start()


def read_refreshed_history(spark: SparkSession, output: str) -> DataFrame:
    """The history over all deliveries so far: of each country the rows that its latest delivery left."""
    stored = _deliveries(spark, f"{output}/history", HISTORY_SCHEMA)
    newest = stored.groupBy("Country").agg(F.max("delivery").alias("delivery"))
    return join_on_keys(stored, newest, ["Country", "delivery"]).select(*HISTORY_COLUMNS)
