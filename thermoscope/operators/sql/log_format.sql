-- uses: records
SELECT ts, timestamp_text || ' - ' || coalesce("user", '') || ': ' || coalesce(message, '') AS text
FROM records
