SELECT City, Country,
       CASE WHEN suffix(Latitude, 'N') THEN TRY_CAST(left(Latitude, length(Latitude) - 1) AS DOUBLE)
            WHEN suffix(Latitude, 'S') THEN -TRY_CAST(left(Latitude, length(Latitude) - 1) AS DOUBLE) END AS latitude_numeric,
       CASE WHEN suffix(Longitude, 'E') THEN TRY_CAST(left(Longitude, length(Longitude) - 1) AS DOUBLE)
            WHEN suffix(Longitude, 'W') THEN -TRY_CAST(left(Longitude, length(Longitude) - 1) AS DOUBLE) END AS longitude_numeric,
       month(try_strptime(dt, '%Y-%m-%d')) AS month, avg(t) AS month_mean, stddev_samp(t) AS month_stddev
FROM (SELECT *, TRY_CAST(AverageTemperature AS DOUBLE) AS t FROM station_months)
WHERE isfinite(t) AND try_strptime(dt, '%Y-%m-%d') IS NOT NULL
GROUP BY ALL
