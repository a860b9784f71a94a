-- uses: records
SELECT make_timestamp(CAST(floor(epoch_us(ts) / 300000000) * 300000000 AS BIGINT)) AS window_start, make_timestamp(CAST(floor(epoch_us(ts) / 300000000) * 300000000 + 300000000 AS BIGINT)) AS window_end, count(*) AS n, avg(duration_ms) AS avg_duration_ms,
       quantile_cont(duration_ms, 0.95) AS p95_duration_ms
FROM records WHERE duration_ms IS NOT NULL GROUP BY 1, 2
