-- uses: history
SELECT CASE WHEN latitude_numeric > 0 THEN 'Northern' ELSE 'Southern' END AS hemisphere,
       avg(temperature) AS avg_temperature, stddev_samp(temperature) AS stddev_temperature,
       count(*) AS total_records,
       count(DISTINCT (City, Country)) FILTER (WHERE City IS NOT NULL AND Country IS NOT NULL) AS num_cities
FROM history WHERE latitude_numeric IS NOT NULL AND latitude_numeric <> 0
GROUP BY 1
