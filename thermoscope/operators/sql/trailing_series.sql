-- uses: polls
WITH target AS (
    SELECT location_name FROM weather_polls GROUP BY 1 ORDER BY count(*) DESC, location_name LIMIT 1
)
SELECT poll_ts AS "timestamp", temperature_celsius AS temperature,
       sqrt(wind_u * wind_u + wind_v * wind_v) AS wind_speed, pressure, humidity
FROM polls
WHERE location_name = (SELECT location_name FROM target)
  AND poll_ts >= TIMESTAMP '2026-02-01 00:00:00' - INTERVAL 24 HOUR AND poll_ts <= TIMESTAMP '2026-02-01 00:00:00'
ORDER BY poll_ts
