-- uses: history
SELECT year, count(DISTINCT City) AS num_cities, round(avg(temperature), 2) AS global_avg_temp,
       round(min(temperature), 2) AS min_temp, round(max(temperature), 2) AS max_temp,
       count(*) FILTER (WHERE is_anomaly) AS anomaly_count,
       count(*) FILTER (WHERE anomaly_status = 'Exceptionally Hot') AS hot_anomalies,
       count(*) FILTER (WHERE anomaly_status = 'Exceptionally Cold') AS cold_anomalies
FROM history WHERE year >= (SELECT max(year) FROM history) - 9
GROUP BY 1
