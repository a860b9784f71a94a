-- uses: history, readings, snapshot
SELECT CASE WHEN latitude > 0 THEN 'Northern' WHEN latitude < 0 THEN 'Southern'
            WHEN latitude = 0 THEN 'Equatorial' END AS hemisphere,
       round(avg(temperature_celsius), 2) AS avg_temp_celsius, round(avg(wind_speed), 2) AS avg_wind_speed,
       round(avg(pressure), 2) AS avg_pressure, round(avg(humidity), 2) AS avg_humidity,
       count(*) AS num_locations, count(*) FILTER (WHERE is_anomaly) AS anomaly_count
FROM snapshot GROUP BY 1
