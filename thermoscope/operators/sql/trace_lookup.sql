-- uses: records
WITH target AS (
    SELECT trace_id FROM records WHERE trace_id IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, trace_id LIMIT 1
)
SELECT ts, service, level, message, method, request_path, status_code, duration_ms, "user"
FROM records WHERE trace_id = (SELECT trace_id FROM target)
ORDER BY ts
