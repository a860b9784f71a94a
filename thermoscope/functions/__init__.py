"""Column helpers: coordinate parsing, banding, scoring, wind and time parsing."""

from thermoscope.functions.columns import (
    anomaly_status,
    hemisphere,
    is_anomaly,
    kelvin_to_celsius,
    latitude_band,
    parse_coordinate,
    parse_iso_utc,
    parse_rfc3339,
    point_name,
    round_half_away,
    score_columns,
    wind_direction,
    wind_speed,
    zscore,
)
