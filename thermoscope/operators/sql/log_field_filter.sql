-- uses: records
SELECT file, job, ts, level, service, logger, message, module, "function", line_no, trace_id, "user", exception, method, request_path, status_code, duration_ms, error_type, extras, raw FROM records
WHERE service = 'climate-api'
  AND TRY_CAST(coalesce(CAST(status_code AS VARCHAR), '') AS DOUBLE) >= 400
  AND coalesce(method, '') = 'GET'
  AND regexp_full_match(coalesce(request_path, ''), '/(data|stats).*')
