-- uses: history, readings, snapshot
SELECT * FROM snapshot WHERE is_anomaly
