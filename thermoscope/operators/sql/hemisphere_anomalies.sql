-- uses: history
SELECT CASE WHEN latitude_numeric > 0 THEN 'Northern' ELSE 'Southern' END AS hemisphere,
       anomaly_status, count(*) AS count
FROM history WHERE latitude_numeric IS NOT NULL AND latitude_numeric <> 0
GROUP BY 1, 2
