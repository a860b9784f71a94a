-- uses: history, station_base, readings, steps, month_base, point_station
WITH latest AS (
    SELECT fetch_id FROM readings
    QUALIFY row_number() OVER (PARTITION BY location_name, latitude, longitude ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
own AS (SELECT *, make_timestamp(CAST(step AS BIGINT) * 1000) AS moment FROM steps WHERE step IS NOT NULL AND fetch_id IN (FROM latest))
SELECT location_name, o.latitude, o.longitude, moment AS "timestamp", t - 273.15 AS temperature_celsius,
       sqrt(wu * wu + wv * wv) AS wind_speed, (((270 - degrees(atan2(wv, wu))) % 360) + 360) % 360 AS wind_direction,
       pa AS pressure, rh AS humidity, s.City, s.Country, month_mean, month_stddev,
       CASE WHEN month_stddev <> 0 THEN (t - 273.15 - month_mean) / month_stddev END AS z,
       coalesce(abs(z) > 2, false) AS is_anomaly,
       CASE WHEN z > 2 THEN 'Exceptionally Hot' WHEN z < -2 THEN 'Exceptionally Cold' ELSE 'Normal' END AS anomaly_status
FROM own o LEFT JOIN point_station s ON o.latitude = s.latitude AND o.longitude = s.longitude
LEFT JOIN month_base m ON m.City IS NOT DISTINCT FROM s.City AND m.Country IS NOT DISTINCT FROM s.Country
    AND m.latitude_numeric IS NOT DISTINCT FROM s.latitude_numeric
    AND m.longitude_numeric IS NOT DISTINCT FROM s.longitude_numeric AND m.month = month(moment)
WHERE EXISTS (SELECT 1 FROM station_base)
