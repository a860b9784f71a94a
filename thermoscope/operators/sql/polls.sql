SELECT *,
       CASE WHEN regexp_matches(poll_time, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z?$')
            THEN TRY_CAST(replace(poll_time, 'Z', '') AS TIMESTAMP) END AS poll_ts
FROM weather_polls
