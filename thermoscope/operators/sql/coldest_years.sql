-- uses: history
SELECT year, City, Country, temperature, historical_mean_temperature, historical_stddev_temperature,
       temperature_zscore
FROM history WHERE anomaly_status = 'Exceptionally Cold'
ORDER BY temperature_zscore ASC, City ASC NULLS LAST, Country ASC NULLS LAST,
         latitude_numeric ASC NULLS LAST, longitude_numeric ASC NULLS LAST, year ASC NULLS LAST
LIMIT 10
