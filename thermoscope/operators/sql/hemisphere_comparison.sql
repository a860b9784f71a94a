-- uses: history
SELECT CASE WHEN latitude_numeric > 0 THEN 'Northern' ELSE 'Southern' END AS hemisphere,
       round(avg(temperature), 2) AS avg_temp, round(stddev_samp(temperature), 2) AS stddev_temp,
       count(DISTINCT City) AS num_cities, count(*) AS total_records,
       count(*) FILTER (WHERE is_anomaly) AS anomaly_count
FROM history WHERE latitude_numeric IS NOT NULL AND latitude_numeric <> 0
GROUP BY 1
