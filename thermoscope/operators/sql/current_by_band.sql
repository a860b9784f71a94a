-- uses: history, readings, snapshot
SELECT CASE WHEN latitude IS NULL THEN NULL
            WHEN latitude >= 60 THEN 'Arctic (60°+)'
            WHEN latitude >= 30 THEN 'Northern Temperate (30-60°)'
            WHEN latitude >= 0 THEN 'Tropical North (0-30°)'
            WHEN latitude >= -30 THEN 'Tropical South (0-30°)'
            WHEN latitude >= -60 THEN 'Southern Temperate (30-60°)'
            ELSE 'Antarctic (60°-)' END AS latitude_band,
       round(avg(temperature_celsius), 2) AS avg_temp, round(avg(wind_speed), 2) AS avg_wind,
       round(avg(pressure), 2) AS avg_pressure, count(*) AS num_locations
FROM snapshot GROUP BY 1
