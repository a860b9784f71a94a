-- uses: readings, steps
WITH forecast AS (
    SELECT DISTINCT latitude, longitude, body, i, step, t - 273.15 AS forecast, (step - first_step) / 3600000 AS lead_hours
    FROM steps WHERE step IS NOT NULL AND t IS NOT NULL
),
observed AS (
    SELECT latitude, longitude, TRY_CAST(replace("timestamp", 'Z', '') AS TIMESTAMP) AS moment, avg(temperature_celsius) AS observed
    FROM (SELECT DISTINCT * FROM weather_polls) WHERE isfinite(temperature_celsius) GROUP BY 1, 2, 3
)
SELECT lead_hours, count(*) AS forecasts, avg(forecast - observed) AS mean_error,
       avg(abs(forecast - observed)) AS mean_abs_error, sqrt(avg((forecast - observed) ^ 2)) AS rmse
FROM forecast f JOIN observed o ON f.latitude = o.latitude AND f.longitude = o.longitude
    AND o.moment = make_timestamp(CAST(step AS BIGINT) * 1000)
GROUP BY lead_hours
