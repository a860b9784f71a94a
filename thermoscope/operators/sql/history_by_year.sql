-- uses: history
SELECT * FROM history WHERE year = 2000
ORDER BY City ASC NULLS LAST, Country ASC NULLS LAST, latitude_numeric ASC NULLS LAST,
         longitude_numeric ASC NULLS LAST
LIMIT 1000
