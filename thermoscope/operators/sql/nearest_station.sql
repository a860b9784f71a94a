-- uses: history, station_base
WITH p AS (SELECT row_number() OVER () AS pid, name, lat, lon FROM watch_points),
ranked AS (
    SELECT p.pid, b.City, b.Country, b.latitude_numeric, b.longitude_numeric,
           sqrt((p.lat - b.latitude_numeric) ^ 2 + (p.lon - b.longitude_numeric) ^ 2) AS distance,
           row_number() OVER (PARTITION BY p.pid ORDER BY
               sqrt((p.lat - b.latitude_numeric) ^ 2 + (p.lon - b.longitude_numeric) ^ 2),
               b.City NULLS FIRST, b.Country NULLS FIRST, b.latitude_numeric, b.longitude_numeric) AS rn
    FROM p JOIN station_base b ON p.lat IS NOT NULL AND p.lon IS NOT NULL
)
SELECT p.name, p.lat, p.lon, r.City, r.Country, r.latitude_numeric AS station_lat,
       r.longitude_numeric AS station_lon, r.distance
FROM p LEFT JOIN (SELECT * FROM ranked WHERE rn = 1) r ON p.pid = r.pid
WHERE EXISTS (SELECT 1 FROM station_base)
