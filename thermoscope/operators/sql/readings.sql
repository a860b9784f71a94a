SELECT fetch_id, fetched_at,
       make_timestamp(CAST(json_extract(body, '$.ts[0]') AS BIGINT) * 1000) AS "timestamp",
       coalesce(location_name, 'Lat' || CAST(latitude AS VARCHAR) || '_Lon' || CAST(longitude AS VARCHAR))
           AS location_name,
       latitude, longitude,
       TRY_CAST(json_extract_string(body, '$."temp-surface"[0]') AS DOUBLE) AS temperature,
       TRY_CAST(json_extract_string(body, '$."wind_u-surface"[0]') AS DOUBLE) AS u,
       TRY_CAST(json_extract_string(body, '$."wind_v-surface"[0]') AS DOUBLE) AS v,
       TRY_CAST(json_extract_string(body, '$."pressure-surface"[0]') AS DOUBLE) AS pressure,
       TRY_CAST(json_extract_string(body, '$."rh-surface"[0]') AS DOUBLE) AS humidity
FROM forecast_payloads
WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
  AND json_type(body, '$.ts') = 'ARRAY' AND json_array_length(body, '$.ts') > 0
  AND json_type(body, '$.ts[0]') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'INTEGER')
