-- uses: records
WITH five AS (
    SELECT service, make_timestamp(CAST(floor(epoch_us(ts) / 300000000) * 300000000 AS BIGINT)) AS window_start, make_timestamp(CAST(floor(epoch_us(ts) / 300000000) * 300000000 + 300000000 AS BIGINT)) AS window_end, count(*) AS total,
           count(*) FILTER (WHERE contains(raw, 'ERROR')) AS errors,
           count(*) FILTER (WHERE level = 'CRITICAL') AS critical
    FROM records GROUP BY 1, 2, 3
),
one AS (
    SELECT service, make_timestamp(CAST(floor(epoch_us(ts) / 60000000) * 60000000 AS BIGINT)) AS window_start, make_timestamp(CAST(floor(epoch_us(ts) / 60000000) * 60000000 + 60000000 AS BIGINT)) AS window_end, count(*) AS total
    FROM records GROUP BY 1, 2, 3
)
SELECT 'error_ratio' AS rule, service, window_start, window_end, errors / total AS value
FROM five WHERE errors / total > 0.05
UNION ALL
SELECT 'critical', service, window_start, window_end, CAST(critical AS DOUBLE) FROM five WHERE critical >= 1
UNION ALL
SELECT 'traffic', service, window_start, window_end, CAST(total AS DOUBLE) FROM one WHERE total > 100
