SELECT CAST(poll_ts AS DATE) AS date, CAST(month(poll_ts) AS INTEGER) AS month, s.City, s.Country,
       p.latitude AS latitude_numeric, p.longitude AS longitude_numeric, temperature_celsius AS temperature,
       month_mean, month_stddev, CASE WHEN month_stddev <> 0 THEN (temperature_celsius - month_mean) / month_stddev END AS temperature_zscore,
       coalesce(abs(temperature_zscore) > 2, false) AS is_anomaly,
       CASE WHEN temperature_zscore > 2 THEN 'Exceptionally Hot' WHEN temperature_zscore < -2 THEN 'Exceptionally Cold' ELSE 'Normal' END AS anomaly_status,
       location_name, poll_ts AS "timestamp", wind_u, wind_v, pressure, humidity
FROM polls p LEFT JOIN point_station s ON p.latitude = s.latitude AND p.longitude = s.longitude
LEFT JOIN month_base m ON s.latitude IS NOT NULL AND m.City IS NOT DISTINCT FROM s.City
    AND m.Country IS NOT DISTINCT FROM s.Country AND m.latitude_numeric IS NOT DISTINCT FROM s.latitude_numeric
    AND m.longitude_numeric IS NOT DISTINCT FROM s.longitude_numeric AND m.month = month(poll_ts)
WHERE EXISTS (SELECT 1 FROM station_base)
