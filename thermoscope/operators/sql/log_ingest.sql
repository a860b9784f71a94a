-- uses: records
SELECT file, job, ts, level, service, logger, message, module, "function", line_no, trace_id, "user", exception, method, request_path, status_code, duration_ms, error_type, extras, raw FROM records
