-- uses: readings
SELECT fetch_id, "timestamp", CAST(fetched_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS poll_time, location_name,
       latitude, longitude, temperature - 273.15 AS temperature_celsius, u AS wind_u, v AS wind_v, pressure, humidity
FROM readings
