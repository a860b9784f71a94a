-- uses: history
SELECT CASE WHEN latitude_numeric IS NULL THEN NULL
            WHEN latitude_numeric >= 60 THEN 'Arctic (60°+)'
            WHEN latitude_numeric >= 30 THEN 'Northern Temperate (30-60°)'
            WHEN latitude_numeric >= 0 THEN 'Tropical North (0-30°)'
            WHEN latitude_numeric >= -30 THEN 'Tropical South (0-30°)'
            WHEN latitude_numeric >= -60 THEN 'Southern Temperate (30-60°)'
            ELSE 'Antarctic (60°-)' END AS latitude_band,
       round(avg(temperature), 2) AS avg_temp, round(min(temperature), 2) AS min_temp,
       round(max(temperature), 2) AS max_temp, count(DISTINCT City) AS num_cities, count(*) AS total_records
FROM history GROUP BY 1
