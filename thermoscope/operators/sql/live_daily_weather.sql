-- uses: polls
SELECT location_name, latitude, longitude, CAST(poll_ts AS DATE) AS date, count(*) AS polls,
       avg(temperature_celsius) AS avg_temp, min(temperature_celsius) AS min_temp, max(temperature_celsius) AS max_temp,
       avg(sqrt(wind_u ^ 2 + wind_v ^ 2)) AS avg_wind, max(sqrt(wind_u ^ 2 + wind_v ^ 2)) AS max_wind,
       avg(pressure) AS avg_pressure, avg(humidity) AS avg_humidity
FROM (SELECT DISTINCT * FROM polls) WHERE poll_ts IS NOT NULL
GROUP BY 1, 2, 3, 4
