-- uses: records
SELECT make_timestamp(CAST(floor(epoch_us(ts) / 300000000) * 300000000 AS BIGINT)) AS window_start, make_timestamp(CAST(floor(epoch_us(ts) / 300000000) * 300000000 + 300000000 AS BIGINT)) AS window_end, coalesce("user", '') AS "user",
       count(DISTINCT list_sort(list_transform(json_keys(raw), lambda k: k || chr(1) ||
           CASE WHEN json_type(raw, '$."' || k || '"') = 'VARCHAR' THEN json_extract_string(raw, '$."' || k || '"')
                ELSE CAST(json_extract(raw, '$."' || k || '"') AS VARCHAR) END))) AS series
FROM records GROUP BY 1, 2, 3
