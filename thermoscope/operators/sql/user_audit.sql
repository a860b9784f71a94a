-- uses: records
SELECT ts, service, level, message, method, request_path, status_code, trace_id
FROM records
WHERE "user" = 'Admin User' AND ts >= TIMESTAMP '2026-02-01 00:00:00' - INTERVAL 24 HOUR
  AND ts <= TIMESTAMP '2026-02-01 00:00:00'
