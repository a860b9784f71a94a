-- uses: records
SELECT CAST(ts AS DATE) AS date, service, method, request_path, count(*) AS requests,
       count(*) FILTER (error_type IS NOT NULL OR status_code >= 500) AS failed,
       count(*) FILTER (error_type IS NULL AND status_code BETWEEN 400 AND 499) AS rejected,
       count(DISTINCT "user") AS users, avg(duration_ms) AS avg_duration_ms,
       quantile_cont(duration_ms, 0.95) AS p95_duration_ms
FROM records WHERE method IS NOT NULL AND request_path IS NOT NULL AND duration_ms IS NOT NULL
GROUP BY ALL
