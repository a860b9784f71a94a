-- uses: records
SELECT d.path AS file, d.line AS raw,
       CASE WHEN json_valid(d.line) AND json_type(d.line) = 'OBJECT' THEN 'bad_timestamp' ELSE 'not_json_object' END AS reason
FROM (SELECT DISTINCT path, line FROM service_logs) d
WHERE NOT EXISTS (SELECT 1 FROM records r WHERE r.file = d.path AND r.raw = d.line)
