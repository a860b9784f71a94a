-- uses: history
SELECT * FROM history
WHERE is_anomaly AND year >= (SELECT max(year) FROM history) - 5 + 1
ORDER BY abs(temperature_zscore) DESC, City ASC NULLS LAST, Country ASC NULLS LAST, year ASC NULLS LAST,
         latitude_numeric ASC NULLS LAST, longitude_numeric ASC NULLS LAST
LIMIT 50
