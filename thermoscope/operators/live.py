"""Live weather: decode forecast responses, score readings and polls, summarise.

Forecast bodies are JSON objects of parallel arrays. Each array element is typed on its
own, so a bad one is null and costs neither the reading nor the job, and no Python runs
per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermoscope.functions.columns import (
    NORMAL,
    hemisphere,
    is_finite,
    json_number,
    kelvin_to_celsius,
    latitude_band,
    parse_iso_utc,
    parse_whole_json,
    point_name,
    round_half_away,
    score_columns,
    utc_date,
    wind_direction,
    wind_speed,
)
from thermoscope.operators.history import clean_monthly, station_baseline, with_coordinates
from thermoscope.operators.joins import join_on_keys, join_small
from thermoscope.sources.tables import WEATHER_POLLS_SCHEMA
from thermoscope.operators.nearest import nearest_match, require_any

# Forecast body: epoch-millisecond steps and one array per measure (surface level).
MEASURES = ["temp-surface", "wind_u-surface", "wind_v-surface", "pressure-surface", "rh-surface"]
FORECAST_BODY = "struct<" + ", ".join(f"`{key}`: variant" for key in ["ts", *MEASURES]) + ">"

READING_COLUMNS = ["timestamp", "location_name", "latitude", "longitude", "temperature", "wind_speed",
                   "wind_direction", "pressure", "humidity", "weather_condition"]
SNAPSHOT_COLUMNS = READING_COLUMNS + [
    "temperature_celsius", "historical_city", "historical_country", "historical_lat", "mean_temperature",
    "stddev_temperature", "distance", "temperature_zscore", "is_anomaly", "anomaly_status"]
LIVE_HISTORY_COLUMNS = [
    "date", "City", "Country", "latitude_numeric", "longitude_numeric", "temperature",
    "historical_mean_temperature", "historical_stddev_temperature", "temperature_zscore", "is_anomaly",
    "anomaly_status", "location_name", "timestamp", "wind_u", "wind_v", "pressure", "humidity"]
MONTHLY_COLUMNS = [
    "date", "month", "City", "Country", "latitude_numeric", "longitude_numeric", "temperature", "month_mean",
    "month_stddev", "temperature_zscore", "is_anomaly", "anomaly_status", "location_name", "timestamp", "wind_u",
    "wind_v", "pressure", "humidity"]


def watch_locations(points: DataFrame) -> DataFrame:
    """Points to watch; a missing name becomes ``Lat{lat}_Lon{lon}``."""
    return points.select(point_name("name", "lat", "lon").alias("name"), "lat", "lon")


def _first(body: str, key: str) -> F.Column:
    """The first element of an array if it is a number."""
    return json_number(F.try_variant_get(F.col(f"{body}.`{key}`"), "$[0]", "variant"))


def decode_forecasts(payloads: DataFrame) -> DataFrame:
    """Parsed first step of each successful response, with the raw envelope columns.

    Adds ``_ok`` (true when the response yields a reading) and ``_reason`` for the rest.
    """
    parsed = payloads.withColumn("_b", parse_whole_json("body", FORECAST_BODY))
    ts0 = _first("_b", "ts")
    reason = (
        F.when(F.col("status").isNull() | (F.col("status") != 200), F.lit("status"))
        .when(F.col("_b").isNull(), F.lit("unparseable body"))
        .when(ts0.isNull(), F.lit("no forecast step"))
    )
    return parsed.select(
        "*",
        F.timestamp_millis(ts0.cast("long")).alias("_ts0"),
        reason.alias("_reason"),
        reason.isNull().alias("_ok"),
    )


def forecast_readings(payloads: DataFrame) -> DataFrame:
    """One current-weather reading per successful fetch (retries give separate rows)."""
    d = decode_forecasts(payloads).where("_ok")
    u, v = _first("_b", "wind_u-surface"), _first("_b", "wind_v-surface")
    return d.select(
        "fetch_id",
        F.col("_ts0").alias("timestamp"),
        point_name("location_name", "latitude", "longitude").alias("location_name"),
        "latitude", "longitude",
        _first("_b", "temp-surface").alias("temperature"),
        wind_speed(u, v).alias("wind_speed"),
        wind_direction(u, v).alias("wind_direction"),
        _first("_b", "pressure-surface").alias("pressure"),
        _first("_b", "rh-surface").alias("humidity"),
        F.lit("unknown").alias("weather_condition"),
        "fetched_at",
    )


def forecast_poll_records(payloads: DataFrame) -> DataFrame:
    """Poll records (the live stream's input) from successful fetches; works on streams."""
    d = decode_forecasts(payloads).where("_ok")
    return d.select(
        "fetch_id",
        F.col("_ts0").alias("timestamp"),
        F.col("fetched_at").alias("poll_time"),
        point_name("location_name", "latitude", "longitude").alias("location_name"),
        "latitude", "longitude",
        kelvin_to_celsius(_first("_b", "temp-surface")).alias("temperature_celsius"),
        _first("_b", "wind_u-surface").alias("wind_u"),
        _first("_b", "wind_v-surface").alias("wind_v"),
        _first("_b", "pressure-surface").alias("pressure"),
        _first("_b", "rh-surface").alias("humidity"),
    )


def rejected_forecasts(payloads: DataFrame) -> DataFrame:
    """Failed or unusable responses with the reason, for landing aside."""
    return decode_forecasts(payloads).where(~F.col("_ok")).select(
        "fetch_id", "location_name", "latitude", "longitude", "fetched_at", "status", "body",
        F.col("_reason").alias("reason"))


def latest_readings(readings: DataFrame) -> DataFrame:
    """Per location the reading of the latest fetch (ties: larger ``fetch_id``).

    An aggregate ``max`` over a struct, combined map-side: a location with many
    fetches never has to be sorted as one window partition.
    """
    keep = ["fetched_at", "fetch_id"] + [c for c in readings.columns
                                         if c not in ("location_name", "fetched_at", "fetch_id")]
    latest = readings.groupBy("location_name").agg(F.max(F.struct(*keep)).alias("_r"))
    return latest.select("location_name", *[F.col(f"_r.{c}").alias(c) for c in keep])


def latitude_baseline(history: DataFrame) -> DataFrame:
    """Per (City, Country, latitude) statistics with a spread and a latitude."""
    return station_baseline(history, ["City", "Country", "latitude_numeric"]).where(
        F.col("latitude_numeric").isNotNull())


def _stored(df: DataFrame, materialize: bool) -> DataFrame:
    return df.checkpoint(eager=True) if materialize else df


def score_snapshot(readings: DataFrame, history: DataFrame, threshold: float = 2.0,
                   materialize: bool = True) -> DataFrame:
    """Latest reading per location scored against the station nearest in latitude.

    With ``materialize`` the (small) latitude baseline is checkpointed once, so the
    history behind it is derived once for all matching levels.
    """
    latest = latest_readings(readings).withColumn("temperature_celsius", kelvin_to_celsius("temperature"))
    baseline = _stored(latitude_baseline(history), materialize)
    matches = nearest_match(
        latest, baseline, point_lat="latitude", point_lon=None, station_lat="latitude_numeric",
        station_lon=None, tie_keys=["City", "Country"],
        carry=["latitude_numeric", "mean_temperature", "stddev_temperature"], metric="latitude")
    m = F.col("match")
    scored = latest.join(matches, on="latitude", how="left").select(
        *READING_COLUMNS, "temperature_celsius",
        m.City.alias("historical_city"), m.Country.alias("historical_country"),
        m.latitude_numeric.alias("historical_lat"), m.mean_temperature.alias("mean_temperature"),
        m.stddev_temperature.alias("stddev_temperature"), m.distance.alias("distance"),
        *score_columns("temperature_celsius", m.mean_temperature, m.stddev_temperature, threshold),
    )
    return require_any(scored, baseline)


def stations_with_coordinates(history: DataFrame) -> DataFrame:
    """Station baseline rows that have both coordinates."""
    return station_baseline(history).where(
        F.col("latitude_numeric").isNotNull() & F.col("longitude_numeric").isNotNull())


def nearest_station(points: DataFrame, stations: DataFrame, materialize: bool = True) -> DataFrame:
    """Every watch point (repeats kept) with its nearest station by planar distance."""
    stations = _stored(stations, materialize)
    matches = nearest_match(
        points, stations, point_lat="lat", point_lon="lon", station_lat="latitude_numeric",
        station_lon="longitude_numeric",
        tie_keys=["City", "Country", "latitude_numeric", "longitude_numeric"], carry=[])
    m = F.col("match")
    out = points.join(matches, on=["lat", "lon"], how="left").select(
        "name", "lat", "lon", m.City.alias("City"), m.Country.alias("Country"),
        m.latitude_numeric.alias("station_lat"), m.longitude_numeric.alias("station_lon"),
        m.distance.alias("distance"))
    return require_any(out, stations)


def decode_poll_batches(batches: DataFrame, column: str = "value") -> DataFrame:
    """Poll records from text holding newline-joined JSON objects, one poll each.

    Each line is parsed against the poll schema; blank lines are skipped and a line
    that is not a JSON object yields no poll.
    """
    line = F.explode(F.split(F.col(column), "\n")).alias("_line")
    lines = batches.select(line).where(F.trim("_line") != "")
    schema = T.StructType(WEATHER_POLLS_SCHEMA.fields + [T.StructField("_bad", T.StringType())])
    parsed = lines.select(F.from_json("_line", schema, {"columnNameOfCorruptRecord": "_bad"}).alias("p"))
    return parsed.where(F.col("p").isNotNull() & F.col("p._bad").isNull()).select(
        *[F.col(f"p.{f.name}").alias(f.name) for f in WEATHER_POLLS_SCHEMA.fields])


def parse_polls(polls: DataFrame) -> DataFrame:
    """Polls with ``poll_time`` parsed to a UTC instant (``poll_ts``)."""
    return polls.withColumn("poll_ts", parse_iso_utc("poll_time"))


def match_stations(points: DataFrame, stations: DataFrame, latitude: str = "latitude", longitude: str = "longitude") -> DataFrame:
    """Each row of ``points`` with ``match``, its nearest station by planar distance; null without coordinates.

    Matching runs once per distinct coordinate; the matches (one row per location)
    are joined back by a size-checked broadcast, so ``points`` is never shuffled for it.
    """
    matches = nearest_match(
        points, stations, point_lat=latitude, point_lon=longitude, station_lat="latitude_numeric",
        station_lon="longitude_numeric",
        tie_keys=["City", "Country", "latitude_numeric", "longitude_numeric"],
        carry=["mean_temperature", "stddev_temperature"])
    return join_small(points, matches, on=[latitude, longitude], how="left")


def score_polls(polls: DataFrame, stations: DataFrame, threshold: float = 2.0,
                materialize: bool = True) -> DataFrame:
    """Live-history rows: each poll (repeats kept) scored against its nearest station.

    Pass ``materialize=False`` when ``stations`` is already a stored table.
    """
    stations = _stored(stations, materialize)
    m = F.col("match")
    out = match_stations(parse_polls(polls), stations).select(
        utc_date("poll_ts").alias("date"),
        m.City.alias("City"), m.Country.alias("Country"),
        F.col("latitude").alias("latitude_numeric"), F.col("longitude").alias("longitude_numeric"),
        F.col("temperature_celsius").alias("temperature"),
        m.mean_temperature.alias("historical_mean_temperature"),
        m.stddev_temperature.alias("historical_stddev_temperature"),
        *score_columns("temperature_celsius", m.mean_temperature, m.stddev_temperature, threshold),
        "location_name", F.col("poll_ts").alias("timestamp"), "wind_u", "wind_v", "pressure", "humidity",
    )
    return require_any(out, stations)


def month_baseline(monthly: DataFrame) -> DataFrame:
    """Per station and calendar month: mean and sample spread over all valid months of the raw export."""
    return (with_coordinates(clean_monthly(monthly))
            .groupBy("City", "Country", "latitude_numeric", "longitude_numeric", "month")
            .agg(F.avg("AverageTemperature").alias("month_mean"), F.stddev_samp("AverageTemperature").alias("month_stddev")))


def _with_month(rows: DataFrame, months: DataFrame) -> DataFrame:
    """``rows`` with their matched station's statistics for their ``month``; null without any."""
    keys = ["City", "Country", "latitude_numeric", "longitude_numeric"]
    same = F.col("month") == F.col("_month")
    for key in keys:
        same = same & F.col(f"match.{key}").eqNullSafe(F.col(f"_{key}"))
    return rows.join(months.withColumnsRenamed({k: f"_{k}" for k in [*keys, "month"]}), same, "left")


def score_polls_by_month(polls: DataFrame, stations: DataFrame, months: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Each poll (repeats kept) against its nearest station's history for the same calendar month.

    ``stations`` and ``months`` (:func:`month_baseline`) are stored tables. Yearly means
    spread little, so against them every summer and winter day would look unusual.
    """
    dated = parse_polls(polls).withColumn("date", utc_date("poll_ts"))
    scored = _with_month(match_stations(dated, stations).withColumn("month", F.month("date")), months)
    out = scored.select(
        "date", "month", F.col("match.City").alias("City"), F.col("match.Country").alias("Country"),
        F.col("latitude").alias("latitude_numeric"), F.col("longitude").alias("longitude_numeric"),
        F.col("temperature_celsius").alias("temperature"), "month_mean", "month_stddev",
        *score_columns("temperature_celsius", "month_mean", "month_stddev", threshold),
        "location_name", F.col("poll_ts").alias("timestamp"), "wind_u", "wind_v", "pressure", "humidity")
    return require_any(out, stations)


def forecast_steps(payloads: DataFrame) -> DataFrame:
    """Every step of every accepted response: fetch, point, ``step`` (epoch ms) and the measures at its place.

    An element that is no number is null, as is what a shorter or missing array lacks. Steps
    whose time is no number are left out.
    """
    accepted = decode_forecasts(payloads).where("_ok")
    lists = accepted.withColumns({f"_l{i}": F.col(f"_b.`{key}`").try_cast("array<variant>") for i, key in enumerate(MEASURES)})
    steps = lists.select("*", F.posexplode(F.col("_b.ts").try_cast("array<variant>")).alias("_at", "_ts"))
    names = ["temperature", "wind_u", "wind_v", "pressure", "humidity"]
    return steps.select(
        "fetch_id", "fetched_at", point_name("location_name", "latitude", "longitude").alias("location_name"),
        "latitude", "longitude", "body", _first("_b", "ts").alias("first_step"), json_number(F.col("_ts")).alias("step"),
        *[json_number(F.get(f"_l{i}", "_at")).alias(name) for i, name in enumerate(names)],
    ).where(F.col("step").isNotNull())


def forecast_outlook(payloads: DataFrame, stations: DataFrame, months: DataFrame, threshold: float = 2.0) -> DataFrame:
    """The weather ahead: every step of each point's latest accepted forecast, scored by calendar month."""
    keys = ["location_name", "latitude", "longitude"]
    accepted = decode_forecasts(payloads).where("_ok")
    point = [point_name("location_name", "latitude", "longitude").alias("location_name"), "latitude", "longitude"]
    latest = accepted.select(*point, "fetched_at", "fetch_id").groupBy(*keys).agg(F.max(F.struct("fetched_at", "fetch_id")).alias("_f"))
    steps = forecast_steps(payloads.join(latest.select(F.col("_f.fetch_id").alias("fetch_id")), "fetch_id", "left_semi"))
    steps = steps.withColumns({"timestamp": F.timestamp_millis(F.col("step").cast("long")),
                               "temperature_celsius": kelvin_to_celsius("temperature")})
    scored = _with_month(match_stations(steps.withColumn("month", F.month(utc_date("timestamp"))), stations), months)
    out = scored.select(
        *keys, "timestamp", "temperature_celsius", wind_speed("wind_u", "wind_v").alias("wind_speed"),
        wind_direction("wind_u", "wind_v").alias("wind_direction"), "pressure", "humidity",
        F.col("match.City").alias("City"), F.col("match.Country").alias("Country"), "month_mean", "month_stddev",
        *score_columns("temperature_celsius", "month_mean", "month_stddev", threshold))
    return require_any(out, stations)


def forecast_accuracy(payloads: DataFrame, polls: DataFrame) -> DataFrame:
    """How far forecast temperatures were off, by hours since the forecast's first step.

    Equal bodies for one point count once, as do equal polls. A forecast is compared with the mean
    observed temperature of exactly its point and time.
    """
    steps = forecast_steps(payloads.where("status = 200").dropDuplicates(["latitude", "longitude", "body"])).where(F.col("temperature").isNotNull())
    ahead = steps.select("latitude", "longitude", F.timestamp_millis(F.col("step").cast("long")).alias("_time"),
                         ((F.col("step") - F.col("first_step")) / 3_600_000.0).alias("lead_hours"),
                         kelvin_to_celsius("temperature").alias("_forecast"))
    seen = (polls.distinct().where(is_finite("temperature_celsius"))
            .groupBy("latitude", "longitude", parse_iso_utc("timestamp").alias("_time"))
            .agg(F.avg("temperature_celsius").alias("_observed")))
    error = F.col("_forecast") - F.col("_observed")
    return (ahead.join(seen, ["latitude", "longitude", "_time"]).groupBy("lead_hours")
            .agg(F.count(F.lit(1)).alias("forecasts"), F.avg(error).alias("mean_error"),
                 F.avg(F.abs(error)).alias("mean_abs_error"), F.sqrt(F.avg(error * error)).alias("rmse")))


PLACE = ["location_name", "latitude", "longitude"]


def anomaly_episodes(scored: DataFrame) -> DataFrame:
    """Runs of successive readings of a place that are unusual in the same way (from monthly scored polls).

    Of several readings at one time the most extreme stands, so repeated polls change nothing. An
    episode ends with the place's next other reading.
    """
    z = F.col("temperature_zscore")
    each = (scored.where(F.col("timestamp").isNotNull() & is_finite("temperature_zscore"))
            .groupBy("location_name", F.col("latitude_numeric").alias("latitude"), F.col("longitude_numeric").alias("longitude"), "timestamp")
            .agg(F.max_by(F.struct(z.alias("z"), "anomaly_status"), F.struct(F.abs(z), z)).alias("_r"))
            .select(*PLACE, "timestamp", "_r.*"))
    order = Window.partitionBy(*PLACE).orderBy("timestamp")
    starts = F.coalesce(F.col("anomaly_status") != F.lag("anomaly_status").over(order), F.lit(True))
    runs = (each.select("*", F.lead("timestamp").over(order).alias("_next"), starts.cast("int").alias("_starts"))
            .withColumn("_run", F.sum("_starts").over(order)).where(F.col("anomaly_status") != NORMAL))
    return (runs.groupBy(*PLACE, "_run", "anomaly_status")
            .agg(F.min("timestamp").alias("started_at"), F.max("timestamp").alias("last_seen_at"),
                 F.max_by("_next", "timestamp").alias("ended_at"), F.count(F.lit(1)).alias("readings"),
                 F.max_by("z", F.abs("z")).alias("peak_zscore"))
            .drop("_run"))


# What is kept of a place's day: enough to add more polls later, and to take every statistic from.
DAY_KEYS = ["location_name", "latitude", "longitude", "date"]
DAY_MEASURES = ["temp", "wind", "pressure", "humidity"]


def daily_parts(polls: DataFrame) -> DataFrame:
    """Counts, sums and extremes per place and UTC day; polls without a valid time are left out."""
    wind = wind_speed("wind_u", "wind_v")
    rows = parse_polls(polls).where(F.col("poll_ts").isNotNull()).select(
        "location_name", "latitude", "longitude", utc_date("poll_ts").alias("date"),
        F.col("temperature_celsius").alias("temp"), wind.alias("wind"), "pressure", "humidity")
    return rows.groupBy(*DAY_KEYS).agg(
        F.count(F.lit(1)).alias("polls"),
        *[f(m).alias(f"{name}_{m}") for m in DAY_MEASURES for name, f in (("n", F.count), ("sum", F.sum), ("min", F.min), ("max", F.max))])


def daily_weather(parts: DataFrame) -> DataFrame:
    """One weather record per place and day from any number of :func:`daily_parts` of it."""
    whole = parts.groupBy(*DAY_KEYS).agg(
        F.sum("polls").alias("polls"),
        *[f(f"{name}_{m}").alias(f"{name}_{m}") for m in DAY_MEASURES
          for name, f in (("n", F.sum), ("sum", F.sum), ("min", F.min), ("max", F.max))])
    avg = lambda m: (F.col(f"sum_{m}") / F.nullif(F.col(f"n_{m}"), F.lit(0))).alias(f"avg_{m}")
    return whole.select(*DAY_KEYS, "polls", avg("temp"), "min_temp", "max_temp", avg("wind"), "max_wind",
                        avg("pressure"), avg("humidity"))


def current_weather(snapshot: DataFrame, text: str | None = None) -> DataFrame:
    """Snapshot rows whose location name contains ``text`` (case-sensitive, literal)."""
    return snapshot if text is None else snapshot.where(F.col("location_name").contains(F.lit(text)))


def current_anomalies(snapshot: DataFrame) -> DataFrame:
    """Anomalous snapshot rows, largest ``|z|`` first."""
    return snapshot.where("is_anomaly").orderBy(F.abs("temperature_zscore").desc(), "location_name")


def live_hemisphere_summary(snapshot: DataFrame) -> DataFrame:
    return snapshot.groupBy(hemisphere("latitude").alias("hemisphere")).agg(
        F.avg("temperature_celsius").alias("avg_current_temp"),
        F.avg("wind_speed").alias("avg_wind_speed"),
        F.avg("pressure").alias("avg_pressure"),
        F.count(F.lit(1)).alias("num_locations"),
        F.count_if("is_anomaly").alias("num_anomalies"),
    )


def live_band_summary(snapshot: DataFrame) -> DataFrame:
    return snapshot.groupBy(latitude_band("latitude").alias("latitude_band")).agg(
        F.avg("temperature_celsius").alias("avg_current_temp"),
        F.avg("wind_speed").alias("avg_wind_speed"),
        F.count(F.lit(1)).alias("num_locations"),
        F.count_if("is_anomaly").alias("num_anomalies"),
    )


def current_by_hemisphere(snapshot: DataFrame) -> DataFrame:
    return snapshot.groupBy(hemisphere("latitude").alias("hemisphere")).agg(
        round_half_away(F.avg("temperature_celsius"), 2).alias("avg_temp_celsius"),
        round_half_away(F.avg("wind_speed"), 2).alias("avg_wind_speed"),
        round_half_away(F.avg("pressure"), 2).alias("avg_pressure"),
        round_half_away(F.avg("humidity"), 2).alias("avg_humidity"),
        F.count(F.lit(1)).alias("num_locations"),
        F.count_if("is_anomaly").alias("anomaly_count"),
    )


def current_by_band(snapshot: DataFrame) -> DataFrame:
    return snapshot.groupBy(latitude_band("latitude").alias("latitude_band")).agg(
        round_half_away(F.avg("temperature_celsius"), 2).alias("avg_temp"),
        round_half_away(F.avg("wind_speed"), 2).alias("avg_wind"),
        round_half_away(F.avg("pressure"), 2).alias("avg_pressure"),
        F.count(F.lit(1)).alias("num_locations"),
    ).orderBy(F.col("latitude_band").asc_nulls_last())


def list_locations(snapshot: DataFrame) -> DataFrame:
    return snapshot.select("location_name").distinct().orderBy("location_name")


def live_report(snapshot: DataFrame) -> DataFrame:
    """Readable rows: matched city, current and historical temperature, spread, z, status."""
    return snapshot.select(
        "location_name",
        F.when(F.col("historical_city").isNotNull() & F.col("historical_country").isNotNull(),
               F.concat("historical_city", F.lit(" ("), "historical_country", F.lit(")"))).alias("matched_city"),
        round_half_away("temperature_celsius", 1).alias("current_temp"),
        round_half_away("mean_temperature", 1).alias("historical_avg"),
        round_half_away("stddev_temperature", 2).alias("std_dev"),
        round_half_away("temperature_zscore", 2).alias("z_score"),
        "anomaly_status",
    )


def live_history_lookup(live_history: DataFrame, text: str | None = None, limit: int = 100) -> DataFrame:
    """Newest scored polls, optionally for names containing ``text``."""
    if not 1 <= limit <= 1000:
        raise ValueError("limit must be between 1 and 1000")
    rows = live_history if text is None else live_history.where(F.col("location_name").contains(F.lit(text)))
    return rows.orderBy(F.col("timestamp").desc_nulls_last(), "location_name",
                        "latitude_numeric", "longitude_numeric").limit(limit)


def _trailing(polls: DataFrame, location: str, hours: int, as_of: str) -> DataFrame:
    if not 1 <= hours <= 168:
        raise ValueError("hours must be between 1 and 168")
    end = F.lit(as_of).cast("timestamp")
    start = end - F.make_dt_interval(F.lit(0), F.lit(hours))
    parsed = parse_polls(polls)
    return parsed.where((F.col("location_name") == location) & (F.col("poll_ts") >= start)
                        & (F.col("poll_ts") <= end))


def trailing_stats(polls: DataFrame, location: str, hours: int = 24,
                   as_of: str = "2026-02-01T00:00:00Z") -> DataFrame:
    """One row of rounded statistics over a location's polls in ``[as_of - hours, as_of]``."""
    rows = _trailing(polls, location, hours, as_of).withColumn("_ws", wind_speed("wind_u", "wind_v"))
    return rows.groupBy("location_name").agg(
        round_half_away(F.avg("temperature_celsius"), 2).alias("avg_temp"),
        round_half_away(F.min("temperature_celsius"), 2).alias("min_temp"),
        round_half_away(F.max("temperature_celsius"), 2).alias("max_temp"),
        round_half_away(F.avg("_ws"), 2).alias("avg_wind"),
        round_half_away(F.max("_ws"), 2).alias("max_wind"),
        round_half_away(F.avg("pressure"), 2).alias("avg_pressure"),
        F.count(F.lit(1)).alias("num_measurements"),
    )


def trailing_series(polls: DataFrame, location: str, hours: int = 24,
                    as_of: str = "2026-02-01T00:00:00Z") -> DataFrame:
    """A location's polls in ``[as_of - hours, as_of]`` in time order."""
    return _trailing(polls, location, hours, as_of).select(
        F.col("poll_ts").alias("timestamp"), F.col("temperature_celsius").alias("temperature"),
        wind_speed("wind_u", "wind_v").alias("wind_speed"), "pressure", "humidity",
    ).orderBy("timestamp")


def busiest_location(polls: DataFrame) -> DataFrame:
    """One row: the location with the most polls (ties: smallest name)."""
    counts = polls.groupBy("location_name").count()
    return counts.orderBy(F.desc("count"), "location_name").limit(1).select("location_name")

