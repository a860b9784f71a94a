WITH lines AS (
    SELECT DISTINCT path, line FROM service_logs
),
obj AS (
    SELECT path, line FROM lines WHERE json_valid(line) AND json_type(line) = 'OBJECT'
),
typed AS (
    SELECT path AS file,
           CASE WHEN starts_with(regexp_extract(path, '([^/]*)$', 1), 'etl-') THEN 'etl'
                WHEN starts_with(regexp_extract(path, '([^/]*)$', 1), 'stream-') THEN 'stream'
                ELSE 'api' END AS job,
           CASE WHEN json_type(line, '$.timestamp') = 'VARCHAR'
                     AND regexp_matches(json_extract_string(line, '$.timestamp'),
                                        '^\d{4}-\d{2}-\d{2}[Tt]\d{2}:\d{2}:\d{2}(\.\d+)?([Zz]|[+-]\d{2}:\d{2})$')
                THEN CAST(TRY_CAST(json_extract_string(line, '$.timestamp') AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
                          AS TIMESTAMP) END AS ts,
           CASE WHEN json_type(line, '$.level') = 'VARCHAR' THEN json_extract_string(line, '$.level') END AS level,
           CASE WHEN json_type(line, '$.service') = 'VARCHAR' THEN json_extract_string(line, '$.service') END AS service,
           CASE WHEN json_type(line, '$.logger') = 'VARCHAR' THEN json_extract_string(line, '$.logger') END AS logger,
           CASE WHEN json_type(line, '$.message') = 'VARCHAR' THEN json_extract_string(line, '$.message') END AS message,
           CASE WHEN json_type(line, '$.module') = 'VARCHAR' THEN json_extract_string(line, '$.module') END AS module,
           CASE WHEN json_type(line, '$.function') = 'VARCHAR' THEN json_extract_string(line, '$.function') END AS "function",
           CASE WHEN json_type(line, '$.line') IN ('BIGINT', 'UBIGINT', 'INTEGER')
                THEN TRY_CAST(json_extract(line, '$.line') AS INTEGER) END AS line_no,
           CASE WHEN json_type(line, '$.trace_id') = 'VARCHAR' THEN json_extract_string(line, '$.trace_id') END AS trace_id,
           CASE WHEN json_type(line, '$.user') = 'VARCHAR' THEN json_extract_string(line, '$.user') END AS "user",
           CASE WHEN json_type(line, '$.exception') = 'VARCHAR' THEN json_extract_string(line, '$.exception') END AS exception,
           CASE WHEN json_type(line, '$.method') = 'VARCHAR' THEN json_extract_string(line, '$.method') END AS method,
           CASE WHEN json_type(line, '$.path') = 'VARCHAR' THEN json_extract_string(line, '$.path') END AS request_path,
           CASE WHEN json_type(line, '$.status_code') IN ('BIGINT', 'UBIGINT', 'INTEGER')
                THEN TRY_CAST(json_extract(line, '$.status_code') AS INTEGER) END AS status_code,
           CASE WHEN json_type(line, '$.duration_ms') IN ('BIGINT', 'UBIGINT', 'INTEGER', 'DOUBLE')
                THEN TRY_CAST(json_extract(line, '$.duration_ms') AS DOUBLE) END AS duration_ms,
           CASE WHEN json_type(line, '$.error_type') = 'VARCHAR' THEN json_extract_string(line, '$.error_type') END AS error_type,
           map_from_entries(list_transform(
               list_filter(json_keys(line), lambda k: NOT list_contains(
                   ['timestamp', 'level', 'service', 'logger', 'message', 'module', 'function', 'line', 'trace_id',
                    'user', 'exception', 'method', 'path', 'status_code', 'duration_ms', 'error_type'], k)),
               lambda k: struct_pack(key := k, value := CASE WHEN json_type(line, '$."' || k || '"') = 'VARCHAR'
                                                       THEN json_extract_string(line, '$."' || k || '"')
                                                       ELSE CAST(json_extract(line, '$."' || k || '"') AS VARCHAR) END)))
               AS extras,
           line AS raw,
           json_extract_string(line, '$.timestamp') AS timestamp_text
    FROM obj
)
SELECT * FROM typed WHERE ts IS NOT NULL
