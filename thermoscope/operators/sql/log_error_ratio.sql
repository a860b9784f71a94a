-- uses: records
SELECT make_timestamp(CAST(floor(epoch_us(ts) / 300000000) * 300000000 AS BIGINT)) AS window_start, make_timestamp(CAST(floor(epoch_us(ts) / 300000000) * 300000000 + 300000000 AS BIGINT)) AS window_end, count(*) AS total,
       count(*) FILTER (WHERE contains(raw, 'ERROR')) AS errors,
       count(*) FILTER (WHERE contains(raw, 'ERROR')) / count(*) AS ratio
FROM records GROUP BY 1, 2
