-- uses: history
SELECT City, Country, count(*) AS count, round(avg(temperature), 2) AS temp_avg,
       round(min(temperature), 2) AS temp_min, round(max(temperature), 2) AS temp_max,
       min(year) AS year_min, max(year) AS year_max,
       count(*) FILTER (WHERE is_anomaly) AS anomaly_count,
       (SELECT count(*) FROM history) AS total_records
FROM history GROUP BY 1, 2
