-- uses: history, readings, snapshot
SELECT CASE WHEN latitude > 0 THEN 'Northern' WHEN latitude < 0 THEN 'Southern'
            WHEN latitude = 0 THEN 'Equatorial' END AS hemisphere,
       avg(temperature_celsius) AS avg_current_temp, avg(wind_speed) AS avg_wind_speed,
       avg(pressure) AS avg_pressure, count(*) AS num_locations,
       count(*) FILTER (WHERE is_anomaly) AS num_anomalies
FROM snapshot GROUP BY 1
