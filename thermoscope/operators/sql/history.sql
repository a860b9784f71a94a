WITH valid AS (
    SELECT CAST(try_strptime(dt, '%Y-%m-%d') AS DATE) AS d,
           TRY_CAST(AverageTemperature AS DOUBLE) AS t,
           City, Country, Latitude, Longitude
    FROM station_months
),
yearly AS (
    SELECT CAST(year(d) AS INTEGER) AS year, City, Country, Latitude, Longitude,
           avg(t) AS temperature, count(*) AS months_count
    FROM valid
    WHERE d IS NOT NULL AND t IS NOT NULL AND isfinite(t)
    GROUP BY 1, 2, 3, 4, 5
    HAVING count(*) >= 6
),
city AS (
    SELECT City, Country, avg(temperature) AS m, stddev_samp(temperature) AS s
    FROM yearly WHERE City IS NOT NULL AND Country IS NOT NULL
    GROUP BY 1, 2
),
scored AS (
    SELECT y.year, y.City, y.Country,
           CASE WHEN suffix(y.Latitude, 'N') THEN TRY_CAST(left(y.Latitude, length(y.Latitude) - 1) AS DOUBLE)
                WHEN suffix(y.Latitude, 'S') THEN -TRY_CAST(left(y.Latitude, length(y.Latitude) - 1) AS DOUBLE) END
               AS latitude_numeric,
           CASE WHEN suffix(y.Longitude, 'E') THEN TRY_CAST(left(y.Longitude, length(y.Longitude) - 1) AS DOUBLE)
                WHEN suffix(y.Longitude, 'W') THEN -TRY_CAST(left(y.Longitude, length(y.Longitude) - 1) AS DOUBLE) END
               AS longitude_numeric,
           y.temperature, c.m AS historical_mean_temperature, c.s AS historical_stddev_temperature,
           CASE WHEN c.s <> 0 THEN (y.temperature - c.m) / c.s END AS temperature_zscore,
           y.months_count
    FROM yearly y LEFT JOIN city c ON y.City = c.City AND y.Country = c.Country
)
SELECT year, City, Country, latitude_numeric, longitude_numeric, temperature,
       historical_mean_temperature, historical_stddev_temperature, temperature_zscore,
       coalesce(abs(temperature_zscore) > 2, false) AS is_anomaly,
       CASE WHEN temperature_zscore > 2 THEN 'Exceptionally Hot'
            WHEN temperature_zscore < -2 THEN 'Exceptionally Cold' ELSE 'Normal' END AS anomaly_status,
       months_count
FROM scored
