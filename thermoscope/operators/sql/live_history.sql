WITH p AS (SELECT row_number() OVER () AS pid, * FROM polls),
ranked AS (
    SELECT p.pid, b.City, b.Country, b.m, b.s,
           row_number() OVER (PARTITION BY p.pid ORDER BY
               sqrt((p.latitude - b.latitude_numeric) ^ 2 + (p.longitude - b.longitude_numeric) ^ 2),
               b.City NULLS FIRST, b.Country NULLS FIRST, b.latitude_numeric, b.longitude_numeric) AS rn
    FROM p JOIN station_base b ON p.latitude IS NOT NULL AND p.longitude IS NOT NULL
),
z AS (
    SELECT CAST(p.poll_ts AS DATE) AS date, r.City, r.Country, p.latitude AS latitude_numeric,
           p.longitude AS longitude_numeric, p.temperature_celsius AS temperature,
           r.m AS historical_mean_temperature, r.s AS historical_stddev_temperature,
           CASE WHEN r.s <> 0 THEN (p.temperature_celsius - r.m) / r.s END AS temperature_zscore,
           p.location_name, p.poll_ts AS "timestamp", p.wind_u, p.wind_v, p.pressure, p.humidity
    FROM p LEFT JOIN (SELECT * FROM ranked WHERE rn = 1) r ON p.pid = r.pid
    WHERE EXISTS (SELECT 1 FROM station_base)
)
SELECT date, City, Country, latitude_numeric, longitude_numeric, temperature, historical_mean_temperature,
       historical_stddev_temperature, temperature_zscore,
       coalesce(abs(temperature_zscore) > 2, false) AS is_anomaly,
       CASE WHEN temperature_zscore > 2 THEN 'Exceptionally Hot'
            WHEN temperature_zscore < -2 THEN 'Exceptionally Cold' ELSE 'Normal' END AS anomaly_status,
       location_name, "timestamp", wind_u, wind_v, pressure, humidity
FROM z
