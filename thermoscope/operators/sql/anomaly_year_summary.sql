WITH scored AS (
WITH valid AS (
    SELECT CAST(try_strptime(dt, '%Y-%m-%d') AS DATE) AS d,
           TRY_CAST(AverageTemperature AS DOUBLE) AS t, City, Country
    FROM station_months
),
v AS (
    SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, City, Country, t
    FROM valid WHERE d IS NOT NULL AND t IS NOT NULL AND isfinite(t)
),
stats AS (
    SELECT City, Country, month, count(*) AS n, avg(t) AS m, stddev_samp(t) AS s
    FROM v WHERE City IS NOT NULL AND Country IS NOT NULL GROUP BY 1, 2, 3
),
z AS (
    SELECT v.year, v.month, v.City, v.Country, v.t AS AverageTemperature,
           CASE WHEN s.n > 1 THEN s.m END AS month_mean, s.s AS month_stddev,
           CASE WHEN s.s <> 0 THEN (v.t - s.m) / s.s END AS temperature_zscore
    FROM v LEFT JOIN stats s ON v.City = s.City AND v.Country = s.Country AND v.month = s.month
)
SELECT year, month, City, Country, AverageTemperature, month_mean, month_stddev, temperature_zscore,
       coalesce(abs(temperature_zscore) > 2, false) AS is_anomaly,
       CASE WHEN temperature_zscore > 2 THEN 'Exceptionally Hot'
            WHEN temperature_zscore < -2 THEN 'Exceptionally Cold' ELSE 'Normal' END AS anomaly_status
FROM z
)
SELECT year, City, Country, count(*) AS anomaly_count, avg(AverageTemperature) AS avg_temperature,
       max(temperature_zscore) AS max_zscore, min(temperature_zscore) AS min_zscore,
       count(*) FILTER (WHERE anomaly_status = 'Exceptionally Hot') AS hot_months,
       count(*) FILTER (WHERE anomaly_status = 'Exceptionally Cold') AS cold_months
FROM scored WHERE is_anomaly
GROUP BY 1, 2, 3
