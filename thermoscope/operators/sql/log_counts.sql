-- uses: records
SELECT make_timestamp(CAST(floor(epoch_us(ts) / 300000000) * 300000000 AS BIGINT)) AS window_start, make_timestamp(CAST(floor(epoch_us(ts) / 300000000) * 300000000 + 300000000 AS BIGINT)) AS window_end, coalesce(level, '') AS group_value, count(*) AS count
FROM records GROUP BY 1, 2, 3
