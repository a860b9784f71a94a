-- uses: polls
WITH target AS (
    SELECT location_name FROM weather_polls GROUP BY 1 ORDER BY count(*) DESC, location_name LIMIT 1
)
SELECT location_name, round(avg(temperature_celsius), 2) AS avg_temp, round(min(temperature_celsius), 2) AS min_temp,
       round(max(temperature_celsius), 2) AS max_temp, round(avg(sqrt(wind_u * wind_u + wind_v * wind_v)), 2) AS avg_wind,
       round(max(sqrt(wind_u * wind_u + wind_v * wind_v)), 2) AS max_wind, round(avg(pressure), 2) AS avg_pressure,
       count(*) AS num_measurements
FROM polls
WHERE location_name = (SELECT location_name FROM target)
  AND poll_ts >= TIMESTAMP '2026-02-01 00:00:00' - INTERVAL 24 HOUR AND poll_ts <= TIMESTAMP '2026-02-01 00:00:00'
GROUP BY 1
