"""From raw monthly station temperatures to scored station-years.

The build is three lazy steps, each a ``DataFrame -> DataFrame`` function:

1. :func:`clean_monthly` casts the text export and drops unusable rows.
2. :func:`yearly_means` rolls months up per station and year (partial aggregation
   runs map-side, so a station's months never travel the network one by one).
3. :func:`score_yearly` z-scores each station-year against its city's history.

The city statistics are an aggregate joined back on ``(City, Country)`` rather than a
window over the city: a window would put every row of one city into one task, and one
city may hold a large share of all rows. The aggregate is combined map-side, and the
join back is left to adaptive execution, which broadcasts the statistics when their
measured size is small and otherwise splits skewed join partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermoscope.functions.columns import is_finite, parse_coordinate, parse_date, parse_number, score_columns
from thermoscope.storage import path_exists, read_by, write_by

STATION_KEYS = ["City", "Country", "Latitude", "Longitude"]
CITY_KEYS = ["City", "Country"]

HISTORY_COLUMNS = [
    "year", "City", "Country", "latitude_numeric", "longitude_numeric", "temperature",
    "historical_mean_temperature", "historical_stddev_temperature", "temperature_zscore",
    "is_anomaly", "anomaly_status", "months_count",
]
HISTORY_SCHEMA = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("City", T.StringType()),
    T.StructField("latitude_numeric", T.DoubleType()),
    T.StructField("longitude_numeric", T.DoubleType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("historical_mean_temperature", T.DoubleType()),
    T.StructField("historical_stddev_temperature", T.DoubleType()),
    T.StructField("temperature_zscore", T.DoubleType()),
    T.StructField("is_anomaly", T.BooleanType()),
    T.StructField("anomaly_status", T.StringType()),
    T.StructField("months_count", T.LongType()),
    T.StructField("Country", T.StringType()),
])


def clean_monthly(monthly: DataFrame) -> DataFrame:
    """Valid monthly rows with ``date``, ``year``, ``month`` and a finite double temperature.

    A row is dropped when ``dt`` is not a ``yyyy-MM-dd`` date or the temperature is not
    a finite number (empty, ``NaN``, ``n/a``). Repeated rows are kept.
    """
    temperature = parse_number("AverageTemperature")
    return (
        monthly
        .select(
            parse_date("dt").alias("date"),
            temperature.alias("AverageTemperature"),
            "City", "Country", "Latitude", "Longitude",
        )
        .where(F.col("date").isNotNull() & (F.abs("AverageTemperature") < float("inf")))  # each mention parses the text again
        .select("*", F.year("date").alias("year"), F.month("date").alias("month"))
    )


def with_coordinates(df: DataFrame) -> DataFrame:
    """Adds ``latitude_numeric`` and ``longitude_numeric`` parsed from the suffixed texts."""
    return df.withColumns({
        "latitude_numeric": parse_coordinate("Latitude", "N", "S"),
        "longitude_numeric": parse_coordinate("Longitude", "E", "W"),
    })


def yearly_means(clean: DataFrame, min_rows: int = 6) -> DataFrame:
    """Per station and year: ``temperature`` (mean) and ``months_count`` (rows, repeats count).

    Stations are the raw ``(City, Country, Latitude, Longitude)`` texts; groups with
    fewer than ``min_rows`` rows are dropped. Coordinates are parsed after grouping,
    once per station-year instead of once per month.
    """
    yearly = (
        clean.groupBy("year", *STATION_KEYS)
        .agg(F.avg("AverageTemperature").alias("temperature"), F.count(F.lit(1)).alias("months_count"))
        .where(F.col("months_count") >= min_rows)
    )
    return with_coordinates(yearly)


def city_statistics(yearly: DataFrame, keys: list[str] = CITY_KEYS, value: str = "temperature") -> DataFrame:
    """Mean and sample stddev of ``value`` per key (null keys form their own groups)."""
    return (
        yearly.groupBy(*keys)
        .agg(F.avg(value).alias("historical_mean_temperature"),
             F.stddev_samp(value).alias("historical_stddev_temperature"))
    )


def score_yearly(yearly: DataFrame, keys: list[str] = CITY_KEYS, threshold: float = 2.0) -> DataFrame:
    """History rows: each station-year scored against its city's pooled statistics.

    Rows with a null key get null statistics and a ``Normal`` label. The join is
    null-safe and the null-key statistics are masked afterwards: a plain equality
    join would make the optimizer push a not-null filter into the statistics branch,
    so the two branches would no longer share one yearly roll-up and the raw scan
    and its shuffle would run twice.
    """
    stats = city_statistics(yearly, keys).select(
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
        "historical_mean_temperature", "historical_stddev_temperature")
    cond = None
    for i, k in enumerate(keys):
        c = yearly[k].eqNullSafe(stats[f"_k{i}"])
        cond = c if cond is None else cond & c
    keyed = F.lit(True)
    for k in keys:
        keyed = keyed & F.col(k).isNotNull()
    joined = yearly.join(stats, on=cond, how="left").select(
        *yearly.columns,
        F.when(keyed, F.col("historical_mean_temperature")).alias("historical_mean_temperature"),
        F.when(keyed, F.col("historical_stddev_temperature")).alias("historical_stddev_temperature"),
    )
    return joined.select(
        "year", "City", "Country", "latitude_numeric", "longitude_numeric", "temperature",
        "historical_mean_temperature", "historical_stddev_temperature",
        *score_columns("temperature", "historical_mean_temperature", "historical_stddev_temperature", threshold),
        "months_count",
    )


def build_history(monthly: DataFrame, min_rows: int = 6, threshold: float = 2.0) -> DataFrame:
    """The whole history build: clean, roll up by year, score. Lazy; nothing runs yet."""
    return score_yearly(yearly_means(clean_monthly(monthly), min_rows), threshold=threshold)


def write_history(history: DataFrame, path: str) -> None:
    """Store history as Parquet partitioned by ``Country``, replacing earlier output.

    ``rebalance`` on ``Country`` lets adaptive execution size the write tasks: a large
    country is split over several tasks (no single huge file), small ones are merged
    (few small files). Rows are sorted within files by city, station and year so
    lookups by city or year skip row groups.
    """
    write_by(history.hint("rebalance", "Country")
             .sortWithinPartitions("Country", "City", "latitude_numeric", "longitude_numeric", "year"), "Country", path)


def read_history(spark, path: str, missing_ok: bool = False) -> DataFrame:
    """Stored history; the ``Country`` partition column is read as text whatever the names look like.

    A missing path raises, unless ``missing_ok``, which gives an empty table of the
    history schema instead.
    """
    if missing_ok and not path_exists(spark, path):
        return spark.createDataFrame([], HISTORY_SCHEMA).select(*HISTORY_COLUMNS)
    return read_by(spark, HISTORY_SCHEMA, "Country", path).select(*HISTORY_COLUMNS)


def station_baseline(history: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per station: ``mean_temperature`` and ``stddev_temperature`` of yearly temperatures.

    Null key values form their own groups. Groups with a null stddev (a single row)
    are dropped; zero spread is kept.
    """
    keys = keys or ["City", "Country", "latitude_numeric", "longitude_numeric"]
    return (
        history.groupBy(*keys)
        .agg(F.avg("temperature").alias("mean_temperature"),
             F.stddev_samp("temperature").alias("stddev_temperature"))
        .where(F.col("stddev_temperature").isNotNull())
    )


# Rows of the raw export that one task counts at once in the quality report.
REPORT_ROWS = 250_000


def quality_report(monthly: DataFrame, min_rows: int = 6) -> DataFrame:
    """Per country: what the history build drops and why, and which input repeats or contradicts itself.

    The rows are shuffled once, by station and year. Within these they are counted in ever coarser
    groups: equal rows, a station's month, a station's year. Only the last step, a country, moves
    counts again. The number of tasks follows the number of rows, so that none has to spill.
    """
    station = ["Country", "City", "Latitude", "Longitude"]
    temperature = parse_number("AverageTemperature")
    tasks = monthly.count() // REPORT_ROWS + 1
    dealt = monthly.withColumn("_date", parse_date("dt")).withColumn("_year", F.year("_date")).repartition(tasks, *station, "_year")
    rows = (dealt.groupBy(*dealt.columns).agg(F.count(F.lit(1)).alias("n"))
            .withColumn("_t", F.when(is_finite(temperature), temperature)))
    dated, valid = F.col("_date").isNotNull(), F.col("_date").isNotNull() & F.col("_t").isNotNull()

    def rows_where(condition) -> F.Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    counts = ["total_rows", "bad_date", "bad_temperature", "valid_rows", "repeated_rows"]
    months = rows.groupBy(*station, "_year", "_date").agg(
        F.sum("n").alias("total_rows"), rows_where(~dated).alias("bad_date"),
        rows_where(dated & ~valid).alias("bad_temperature"), rows_where(valid).alias("valid_rows"),
        F.sum(F.col("n") - 1).alias("repeated_rows"),
        (F.max(F.when(valid, F.col("_t"))) > F.min(F.when(valid, F.col("_t")))).alias("_conflict"))
    years = with_coordinates(months.groupBy(*station, "_year").agg(
        *[F.sum(c).alias(c) for c in counts], F.count_if("_conflict").alias("conflicting_months")))
    unplaced = F.col("latitude_numeric").isNull() | F.col("longitude_numeric").isNull()
    total = {c: F.sum(c).alias(c) for c in counts}
    return years.groupBy("Country").agg(
        *[total[c] for c in counts[:4]], F.sum(F.when(unplaced, F.col("valid_rows")).otherwise(0)).alias("no_coordinates"),
        total["repeated_rows"], F.sum("conflicting_months").alias("conflicting_months"),
        F.count_if(F.col("valid_rows") > 0).alias("station_years"),
        F.count_if((F.col("valid_rows") > 0) & (F.col("valid_rows") < min_rows)).alias("short_station_years"))
