-- uses: history
SELECT DISTINCT City, Country FROM history
WHERE contains(lower(City), lower('val'))
ORDER BY City ASC NULLS LAST, Country ASC NULLS LAST
LIMIT 50
