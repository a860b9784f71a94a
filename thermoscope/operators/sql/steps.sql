SELECT r.*, f.body, i, CAST(json_extract(f.body, '$.ts[0]') AS DOUBLE) AS first_step,
       CASE WHEN json_type(f.body, '$.ts[' || i || ']') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(json_extract(f.body, '$.ts[' || i || ']') AS DOUBLE) END AS step,
       TRY_CAST(json_extract(f.body, '$."temp-surface"[' || i || ']') AS DOUBLE) AS t,
       TRY_CAST(json_extract(f.body, '$."wind_u-surface"[' || i || ']') AS DOUBLE) AS wu,
       TRY_CAST(json_extract(f.body, '$."wind_v-surface"[' || i || ']') AS DOUBLE) AS wv,
       TRY_CAST(json_extract(f.body, '$."pressure-surface"[' || i || ']') AS DOUBLE) AS pa,
       TRY_CAST(json_extract(f.body, '$."rh-surface"[' || i || ']') AS DOUBLE) AS rh
FROM readings r JOIN forecast_payloads f USING (fetch_id),
     LATERAL (SELECT unnest(range(CAST(json_array_length(f.body, '$.ts') AS BIGINT))) AS i)
