"""Readers for the service's raw inputs, each with a declared schema.

Declaring the schema skips inference (no extra pass over the files) and keeps the
column types fixed whatever the files hold. Paths may be files, directories or globs.
"""

from __future__ import annotations

import csv
import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermoscope.storage import files

# Monthly export: every field is text, cleaned later.
STATION_MONTHS_SCHEMA = T.StructType([
    T.StructField(name, T.StringType())
    for name in ["dt", "AverageTemperature", "AverageTemperatureUncertainty",
                 "City", "Country", "Latitude", "Longitude"]
])

WATCH_POINTS_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])

FORECAST_PAYLOADS_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("location_name", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

WEATHER_POLLS_SCHEMA = T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("poll_time", T.StringType()),
    T.StructField("location_name", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("temperature_celsius", T.DoubleType()),
    T.StructField("wind_u", T.DoubleType()),
    T.StructField("wind_v", T.DoubleType()),
    T.StructField("pressure", T.DoubleType()),
    T.StructField("humidity", T.DoubleType()),
])

SERVICE_LOGS_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line", T.StringType()),
])

FORECAST_REPLIES_SCHEMA = T.StructType([
    T.StructField("reply_id", T.LongType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

SCHEMAS = {
    "station_months": STATION_MONTHS_SCHEMA,
    "watch_points": WATCH_POINTS_SCHEMA,
    "forecast_payloads": FORECAST_PAYLOADS_SCHEMA,
    "forecast_replies": FORECAST_REPLIES_SCHEMA,
    "weather_polls": WEATHER_POLLS_SCHEMA,
    "service_logs": SERVICE_LOGS_SCHEMA,
}


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one input table stored as ``<source_dir>/<name>.parquet``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))


# What the CSV parser puts in the place of an empty field, so that ``""`` stays empty text.
NO_FIELD = "\x00"


def _header(spark: SparkSession, file: str) -> tuple[str, ...]:
    """Column names of a headed CSV file, given as a URI; none if it is empty. Only its start is read."""
    jvm = spark.sparkContext._jvm
    fs, path = files(spark, jvm.java.net.URI(file))
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(fs.getConf()).getCodec(path)
    stream = fs.open(path)
    lines = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8"))
    try:
        text = ""
        while not text.strip() or text.count('"') % 2:  # a quoted name may hold line breaks
            line = lines.readLine()
            if line is None:
                break
            text = f"{text}\n{line}" if text.strip() else line.removeprefix("\ufeff")
    finally:
        lines.close()
    return tuple(next(csv.reader([text]))) if text.strip() else ()


def read_headed_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Text columns of a headed CSV export, each file read by its own header.

    Files may have their columns in different orders, and further ones; a column of ``schema`` that a
    file lacks is null. An empty field is null, ``""`` is empty text, and quoted fields may hold commas,
    doubled quotes and line breaks. Since only the start of a file tells where quotes open, one task
    reads a whole file: large exports come as several files. Files with equal headers are read together,
    with exactly their columns: the parser is many times slower on rows that don't fill its schema.
    """
    alike: dict[tuple[str, ...], list[str]] = {}
    for file in spark.read.text(path).inputFiles():
        name = files(spark, spark.sparkContext._jvm.java.net.URI(file))[1].toString()
        alike.setdefault(_header(spark, file), []).append(re.sub(r"[][{}*?\\]", r"\\\g<0>", name))  # not as a pattern

    def read(header: tuple[str, ...], own: list[str]) -> DataFrame:
        names = [n if n in schema.names and header.index(n) == i else f"_c{i}" for i, n in enumerate(header)]
        rows = (spark.read.schema(T.StructType([T.StructField(n, T.StringType()) for n in names]))
                .options(header=True, multiLine=True, quote='"', escape='"', nullValue=NO_FIELD, emptyValue="", mode="PERMISSIVE",
                         ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
                .csv(path if len(alike) == 1 else own))
        return rows.select(*[F.col(n) if n in names else F.lit(None).cast("string").alias(n) for n in schema.names])

    tables = [read(header, own) for header, own in alike.items() if header]
    return reduce(DataFrame.unionByName, tables) if tables else spark.createDataFrame([], schema)


def read_station_months_csv(spark: SparkSession, path: str) -> DataFrame:
    """The headed CSV export of monthly temperatures (files, folder or glob), every column as text."""
    return read_headed_csv(spark, path, STATION_MONTHS_SCHEMA)


# Names of the services' log files, in any folder. A file can fit more than one.
LOG_FILE_NAMES = ["*.log", "etl-*.log", "stream-*.log"]


def _log_lines(reader, folder: str, names: list[str]) -> DataFrame:
    """``path`` (below ``folder``) and ``line`` of the files with one of the names, each file once."""
    lines = (reader.options(lineSep="\n", recursiveFileLookup=True, pathGlobFilter="{" + ",".join(names) + "}")
             .text(folder).withColumn("_file", F.col("_metadata.file_path")))
    root = folder.split(":", 1)[-1].rstrip("/")
    decoded = F.url_decode(F.replace("_file", F.lit("+"), F.lit("%2B")))
    below = F.substring(decoded, F.instr(decoded, F.lit(root)) + len(root), F.length(decoded))
    return lines.select(below.alias("path"), F.col("value").alias("line"))


def read_log_files(spark: SparkSession, folder: str, names: list[str] = LOG_FILE_NAMES) -> DataFrame:
    """Lines of the log files below ``folder``, with the path of each file from there on."""
    return _log_lines(spark.read, folder, names)


def stream_log_files(spark: SparkSession, folder: str, names: list[str] = LOG_FILE_NAMES,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The same lines as a stream. A file is read when it first appears: rotate files into ``folder`` when they are complete."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _log_lines(reader, folder, names)


def stream_table(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read an input table as a stream of Parquet files with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
