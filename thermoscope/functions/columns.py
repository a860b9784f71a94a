"""Column expressions shared by the batch, live and streaming jobs.

Every helper returns a ``Column`` built from Spark built-ins, so it stays inside
whole-stage code generation and works unchanged on batch and streaming frames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Anomaly labels and the z-score threshold used by every scoring step.
HOT = "Exceptionally Hot"
COLD = "Exceptionally Cold"
NORMAL = "Normal"
Z_THRESHOLD = 2.0

# Latitude bands, tested in this order; the first lower bound reached wins.
LATITUDE_BANDS = [
    (60.0, "Arctic (60°+)"),
    (30.0, "Northern Temperate (30-60°)"),
    (0.0, "Tropical North (0-30°)"),
    (-30.0, "Tropical South (0-30°)"),
    (-60.0, "Southern Temperate (30-60°)"),
]
ANTARCTIC = "Antarctic (60°-)"

NORTHERN = "Northern"
SOUTHERN = "Southern"
EQUATORIAL = "Equatorial"

# RFC 3339 date-time text: date, 'T', time, optional fraction, then 'Z' or an offset.
RFC3339_PATTERN = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)\z"

# A decimal number, with or without an exponent.
NUMBER_PATTERN = r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"

# ISO-8601 poll times: optional fraction, optional 'Z'; no zone means UTC.
ISO_LOCAL_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(text: Column | str) -> Column:
    """A decimal number as double, null for any other text (also ``3.5f`` and ``0x1p3``, which a cast takes)."""
    t = F.trim(_col(text))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def parse_date(text: Column | str) -> Column:
    """The date of ``yyyy-MM-dd`` text, null for any other (a cast alone also takes ``2000-01-1T``)."""
    t = _col(text)
    return F.when(t.rlike(r"\A\d{4}-\d{2}-\d{2}\z"), t.try_cast("date"))


def parse_coordinate(text: Column | str, positive: str, negative: str) -> Column:
    """Degrees from text such as ``57.05N``; ``negative`` suffix negates.

    Any other suffix (lower case included) or no suffix gives null.
    """
    t = _col(text)
    number = parse_number(F.left(t, F.length(t) - 1))
    return F.when(t.endswith(positive), number).when(t.endswith(negative), -number)


def latitude_band(lat: Column | str) -> Column:
    """Six-way latitude band; null latitude gives null."""
    lat = _col(lat)
    expr = F.when(lat.isNull(), F.lit(None).cast("string"))
    for bound, label in LATITUDE_BANDS:
        expr = expr.when(lat >= bound, F.lit(label))
    return expr.otherwise(F.lit(ANTARCTIC))


def hemisphere(lat: Column | str) -> Column:
    """``Northern`` above 0, ``Southern`` below, ``Equatorial`` at 0, null for null."""
    lat = _col(lat)
    return (
        F.when(lat > 0, F.lit(NORTHERN))
        .when(lat < 0, F.lit(SOUTHERN))
        .when(lat == 0, F.lit(EQUATORIAL))
    )


def zscore(value: Column | str, mean: Column | str, stddev: Column | str) -> Column:
    """``(value - mean) / stddev``; null when any input is null or stddev is 0."""
    value, mean, stddev = _col(value), _col(mean), _col(stddev)
    return F.when(stddev != 0, (value - mean) / stddev)


def anomaly_status(z: Column | str, threshold: float = Z_THRESHOLD) -> Column:
    """Label strictly beyond the threshold; a null z is ``Normal``."""
    z = _col(z)
    return F.when(z > threshold, F.lit(HOT)).when(z < -threshold, F.lit(COLD)).otherwise(F.lit(NORMAL))


def is_anomaly(z: Column | str, threshold: float = Z_THRESHOLD) -> Column:
    """``|z| > threshold``, never null."""
    return F.coalesce(F.abs(_col(z)) > threshold, F.lit(False))


def score_columns(value: Column | str, mean: Column | str, stddev: Column | str,
                  threshold: float = Z_THRESHOLD) -> list[Column]:
    """The three scoring columns: ``temperature_zscore``, ``is_anomaly``, ``anomaly_status``."""
    z = zscore(value, mean, stddev)
    return [
        z.alias("temperature_zscore"),
        is_anomaly(z, threshold).alias("is_anomaly"),
        anomaly_status(z, threshold).alias("anomaly_status"),
    ]


def kelvin_to_celsius(kelvin: Column | str) -> Column:
    return _col(kelvin) - 273.15


def wind_speed(u: Column | str, v: Column | str) -> Column:
    """``sqrt(u² + v²)``; null if either component is null."""
    u, v = _col(u), _col(v)
    return F.sqrt(u * u + v * v)


def wind_direction(u: Column | str, v: Column | str) -> Column:
    """Meteorological direction ``(270 - atan2(v, u)°) mod 360`` in ``[0, 360)``."""
    u, v = _col(u), _col(v)
    return F.pmod(F.lit(270.0) - F.degrees(F.atan2(v, u)), F.lit(360.0))


def decimal_text(x: Column | str) -> Column:
    """Shortest round-trip decimal text of a double in plain notation (``48.8566``, ``0.0``, ``0.0001``).

    Spark writes magnitudes below 0.001 in scientific notation (``1.0E-4``); those are
    rendered through a decimal instead, dropping the trailing zeros.
    """
    x = _col(x)
    small = F.regexp_replace(x.cast("decimal(38,18)").cast("string"), "0+$", "")
    return F.when((x != 0) & (F.abs(x) < 0.001), small).otherwise(x.cast("string"))


def point_name(name: Column | str, lat: Column | str, lon: Column | str) -> Column:
    """The name, or ``Lat{lat}_Lon{lon}`` with shortest round-trip decimals when null."""
    return F.coalesce(
        _col(name),
        F.concat(F.lit("Lat"), decimal_text(lat), F.lit("_Lon"), decimal_text(lon)),
    )


def round_half_away(x: Column | str, places: int) -> Column:
    """Round half away from zero (Spark's ``round`` is HALF_UP on the decimal text)."""
    return F.round(_col(x), places)


def parse_rfc3339(text: Column | str) -> Column:
    """Instant of RFC 3339 text, null for anything else (``yesterday`` included).

    ``t`` and ``z`` may be lower case. The offset is applied here, since a cast takes none beyond 18 hours.
    """
    t = F.upper(_col(text))
    local = F.regexp_replace(t, r"(Z|[+-]\d{2}:\d{2})$", "Z").try_cast("timestamp")
    offset = F.regexp_extract(t, r"([+-])(\d{2}):(\d{2})$", 0)
    minutes = F.substring(offset, 2, 2).try_cast("int") * 60 + F.substring(offset, 5, 2).try_cast("int")
    signed = F.when(offset == "", F.lit(0)).when(offset.startswith("-"), -minutes).otherwise(minutes)
    instant = F.timestamp_micros(F.unix_micros(local) - signed.cast("long") * 60_000_000)
    return F.when(t.rlike(RFC3339_PATTERN), instant)


def parse_whole_json(text: Column | str, schema: str) -> Column:
    """``text`` read by ``schema`` if it is one whole JSON value of that kind; null for any other text.

    The parser stops after the first value. So the text is wrapped in an object whose last field is
    the text's own hash: it is reached only if nothing but white space follows the text's value.
    """
    t = _col(text)
    mark = F.xxhash64(t).cast("string")
    wrapped = F.concat(F.lit('{"text":'), t, F.lit(',"end":"'), mark, F.lit('"}'))
    parsed = F.from_json(wrapped, f"text {schema}, end string", {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return F.when(parsed["end"] == mark, parsed["text"])


def json_number(value: Column) -> Column:
    """A variant as double if it is a JSON number; null for text, true, lists and the like."""
    return F.when(F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)"), F.try_variant_get(value, "$", "double"))


def parse_iso_utc(text: Column | str) -> Column:
    """Instant of ``yyyy-MM-ddTHH:mm:ss[.f][Z]`` text read as UTC; other text gives null."""
    t = _col(text)
    utc = F.concat(F.regexp_replace(t, "Z$", ""), F.lit("Z"))
    return F.when(t.rlike(ISO_LOCAL_PATTERN), utc.try_cast("timestamp"))


def is_finite(x: Column | str) -> Column:
    x = _col(x)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))
