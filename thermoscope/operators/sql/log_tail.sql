-- uses: records
SELECT file, job, ts, level, service, logger, message, module, "function", line_no, trace_id, "user", exception, method, request_path, status_code, duration_ms, error_type, extras, raw FROM records
WHERE service = 'climate-api' AND ts >= TIMESTAMP '2026-01-18 00:00:00' AND ts < TIMESTAMP '2026-01-19 00:00:00'
ORDER BY ts DESC, raw ASC
LIMIT 100
