-- uses: history, trends
SELECT * FROM trends
ORDER BY warming_rate_per_decade ASC, City ASC NULLS LAST, Country ASC NULLS LAST, latitude_numeric ASC NULLS LAST
LIMIT 10
