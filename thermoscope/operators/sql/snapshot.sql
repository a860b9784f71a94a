WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY location_name ORDER BY fetched_at DESC, fetch_id DESC) AS rn
        FROM readings
    ) WHERE rn = 1
),
base AS (
    SELECT City, Country, latitude_numeric, avg(temperature) AS m, stddev_samp(temperature) AS s
    FROM history GROUP BY 1, 2, 3
    HAVING stddev_samp(temperature) IS NOT NULL AND latitude_numeric IS NOT NULL
),
ranked AS (
    SELECT l.location_name, b.City, b.Country, b.latitude_numeric, b.m, b.s,
           abs(l.latitude - b.latitude_numeric) AS distance,
           row_number() OVER (PARTITION BY l.location_name
                              ORDER BY abs(l.latitude - b.latitude_numeric), b.City NULLS FIRST,
                                       b.Country NULLS FIRST) AS rn
    FROM latest l JOIN base b ON l.latitude IS NOT NULL
),
scored AS (
    SELECT l."timestamp", l.location_name, l.latitude, l.longitude, l.temperature,
           sqrt(l.u * l.u + l.v * l.v) AS wind_speed,
           (((270 - degrees(atan2(l.v, l.u))) % 360) + 360) % 360 AS wind_direction,
           l.pressure, l.humidity, 'unknown' AS weather_condition,
           l.temperature - 273.15 AS temperature_celsius,
           r.City AS historical_city, r.Country AS historical_country, r.latitude_numeric AS historical_lat,
           r.m AS mean_temperature, r.s AS stddev_temperature, r.distance,
           CASE WHEN r.s <> 0 THEN (l.temperature - 273.15 - r.m) / r.s END AS temperature_zscore
    FROM latest l LEFT JOIN (SELECT * FROM ranked WHERE rn = 1) r ON l.location_name = r.location_name
    WHERE EXISTS (SELECT 1 FROM base)
)
SELECT *, coalesce(abs(temperature_zscore) > 2, false) AS is_anomaly,
       CASE WHEN temperature_zscore > 2 THEN 'Exceptionally Hot'
            WHEN temperature_zscore < -2 THEN 'Exceptionally Cold' ELSE 'Normal' END AS anomaly_status
FROM scored
