-- uses: records
WITH d AS (SELECT CAST(ts AS DATE) AS day, count(*) AS count FROM records GROUP BY 1)
SELECT d.day, d.count, p.count AS previous_count
FROM d LEFT JOIN d p ON p.day = d.day - 1
