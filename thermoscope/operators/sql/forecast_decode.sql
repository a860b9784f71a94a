-- uses: readings
SELECT fetch_id, "timestamp", location_name, latitude, longitude, temperature,
       sqrt(u * u + v * v) AS wind_speed,
       (((270 - degrees(atan2(v, u))) % 360) + 360) % 360 AS wind_direction,
       pressure, humidity, 'unknown' AS weather_condition
FROM readings
