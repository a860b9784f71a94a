-- uses: history
SELECT * FROM history WHERE year >= (SELECT max(year) FROM history) - 5 + 1
ORDER BY year DESC, City ASC NULLS LAST, Country ASC NULLS LAST, latitude_numeric ASC NULLS LAST,
         longitude_numeric ASC NULLS LAST
LIMIT 500
