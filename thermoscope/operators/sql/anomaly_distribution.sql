-- uses: history
SELECT anomaly_status, count(*) AS count FROM history GROUP BY 1
