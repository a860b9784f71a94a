-- uses: history, station_base, polls, month_base, point_station, monthly_scored
WITH each AS (
    SELECT location_name, latitude_numeric AS latitude, longitude_numeric AS longitude, "timestamp" AS ts,
           temperature_zscore AS z, anomaly_status AS status
    FROM monthly_scored WHERE ts IS NOT NULL AND isfinite(z)
    QUALIFY row_number() OVER (PARTITION BY location_name, latitude, longitude, ts ORDER BY abs(z) DESC, z DESC) = 1
),
marked AS (
    SELECT *, lead(ts) OVER w AS next_ts, row_number() OVER w
           - row_number() OVER (PARTITION BY location_name, latitude, longitude, status ORDER BY ts) AS island
    FROM each WINDOW w AS (PARTITION BY location_name, latitude, longitude ORDER BY ts)
)
SELECT location_name, latitude, longitude, status AS anomaly_status, min(ts) AS started_at, max(ts) AS last_seen_at,
       arg_max_null(next_ts, ts) AS ended_at, count(*) AS readings, arg_max(z, abs(z)) AS peak_zscore
FROM marked WHERE status <> 'Normal' GROUP BY location_name, latitude, longitude, status, island
