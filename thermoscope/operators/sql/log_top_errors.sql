-- uses: records
WITH c AS (
    SELECT make_timestamp(CAST(floor(epoch_us(ts) / 3600000000) * 3600000000 AS BIGINT)) AS window_start, make_timestamp(CAST(floor(epoch_us(ts) / 3600000000) * 3600000000 + 3600000000 AS BIGINT)) AS window_end, message, count(*) AS count
    FROM records WHERE contains(raw, 'ERROR') GROUP BY 1, 2, 3
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY count DESC, message ASC NULLS LAST) AS rank
    FROM c
)
SELECT window_start, window_end, message, count, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 5
