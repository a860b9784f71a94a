-- uses: records
WITH m AS (SELECT DISTINCT service, ts FROM records),
g AS (
    SELECT service, lag(ts) OVER (PARTITION BY service ORDER BY ts) AS last_seen, ts AS next_seen FROM m
)
SELECT service, last_seen, next_seen, (epoch_us(next_seen) - epoch_us(last_seen)) / 1e6 AS silent_seconds
FROM g WHERE last_seen IS NOT NULL AND (epoch_us(next_seen) - epoch_us(last_seen)) / 1e6 > 120
