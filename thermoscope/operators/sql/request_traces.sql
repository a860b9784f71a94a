-- uses: records
WITH own AS (
    SELECT *, method IS NOT NULL AND request_path IS NOT NULL AS request FROM records WHERE trace_id <> ''
),
open AS (
    SELECT trace_id, sum(greatest(0, arrivals - ends)) AS unanswered FROM (
        SELECT trace_id, count(*) FILTER (duration_ms IS NULL) AS arrivals, count(*) FILTER (duration_ms IS NOT NULL) AS ends
        FROM own WHERE request GROUP BY trace_id, method, request_path) GROUP BY trace_id
)
SELECT trace_id, min(ts) AS started_at, max(ts) AS last_seen_at, (epoch_us(max(ts)) - epoch_us(min(ts))) / 1000.0 AS elapsed_ms,
       count(*) AS records, count(*) FILTER (level IN ('ERROR', 'CRITICAL')) AS errors,
       coalesce(list_sort(list(DISTINCT service) FILTER (service IS NOT NULL)), []) AS services,
       coalesce(list_sort(list(DISTINCT "user") FILTER ("user" IS NOT NULL)), []) AS users,
       count(*) FILTER (request AND duration_ms IS NOT NULL) AS finished,
       count(*) FILTER (request AND duration_ms IS NOT NULL AND (error_type IS NOT NULL OR status_code >= 500)) AS failed,
       CAST(coalesce(any_value(open.unanswered), 0) AS BIGINT) AS unanswered
FROM own LEFT JOIN open USING (trace_id) GROUP BY trace_id
