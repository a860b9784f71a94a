-- uses: records
SELECT ts, service, method, request_path, status_code, duration_ms, trace_id, "user"
FROM records WHERE duration_ms > 1000
