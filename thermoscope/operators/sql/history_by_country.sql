-- uses: history
SELECT * FROM history WHERE Country = 'Kaldora'
ORDER BY year DESC, City ASC NULLS LAST, Country ASC NULLS LAST, latitude_numeric ASC NULLS LAST,
         longitude_numeric ASC NULLS LAST
LIMIT 1000
