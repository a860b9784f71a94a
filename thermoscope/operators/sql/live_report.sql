-- uses: history, readings, snapshot
SELECT location_name,
       CASE WHEN historical_city IS NOT NULL AND historical_country IS NOT NULL
            THEN historical_city || ' (' || historical_country || ')' END AS matched_city,
       round(temperature_celsius, 1) AS current_temp, round(mean_temperature, 1) AS historical_avg,
       round(stddev_temperature, 2) AS std_dev, round(temperature_zscore, 2) AS z_score, anomaly_status
FROM snapshot
