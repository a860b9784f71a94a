WITH r AS (
    SELECT *, TRY_CAST(AverageTemperature AS DOUBLE) AS v,
           CASE WHEN regexp_full_match(dt, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(dt AS DATE) END AS d,
           CASE WHEN isfinite(v) THEN v END AS t,
           regexp_full_match(Latitude, '[0-9.]+[NS]') AND regexp_full_match(Longitude, '[0-9.]+[EW]') AS placed
    FROM station_months
),
valid AS (SELECT * FROM r WHERE d IS NOT NULL AND t IS NOT NULL),
counts AS (
    SELECT Country, count(*) AS total_rows, count(*) FILTER (d IS NULL) AS bad_date,
           count(*) FILTER (d IS NOT NULL AND t IS NULL) AS bad_temperature,
           count(*) FILTER (d IS NOT NULL AND t IS NOT NULL) AS valid_rows,
           count(*) FILTER (d IS NOT NULL AND t IS NOT NULL AND NOT placed) AS no_coordinates
    FROM r GROUP BY 1
),
different AS (SELECT Country, count(*) AS n FROM (SELECT DISTINCT * FROM station_months) GROUP BY 1),
conflicts AS (
    SELECT Country, count(*) AS n FROM (
        SELECT Country FROM valid GROUP BY Country, City, Latitude, Longitude, dt HAVING count(DISTINCT t) > 1) GROUP BY 1
),
years AS (
    SELECT Country, count(*) AS n, count(*) FILTER (rows < 6) AS short FROM (
        SELECT Country, count(*) AS rows FROM valid GROUP BY Country, City, Latitude, Longitude, year(d)) GROUP BY 1
)
SELECT c.*, total_rows - f.n AS repeated_rows, coalesce(x.n, 0) AS conflicting_months, coalesce(y.n, 0) AS station_years,
       coalesce(y.short, 0) AS short_station_years
FROM counts c JOIN different f ON c.Country IS NOT DISTINCT FROM f.Country
LEFT JOIN conflicts x ON c.Country IS NOT DISTINCT FROM x.Country LEFT JOIN years y ON c.Country IS NOT DISTINCT FROM y.Country
