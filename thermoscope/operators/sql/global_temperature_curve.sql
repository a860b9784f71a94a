-- uses: history
WITH placed AS (
    SELECT *, (City, Country, latitude_numeric, longitude_numeric) AS station FROM history
    WHERE latitude_numeric BETWEEN -90 AND 90 AND longitude_numeric BETWEEN -180 AND 180
),
normals AS (SELECT station, avg(temperature) AS normal FROM placed WHERE year BETWEEN 1951 AND 1980 GROUP BY 1),
cells AS (
    SELECT year, least(floor((latitude_numeric + 90) / 5), 35) AS band, floor((longitude_numeric + 180) / 5) % 72 AS col,
           avg(temperature - normal) AS departure, count(DISTINCT placed.station) AS stations
    FROM placed JOIN normals ON placed.station IS NOT DISTINCT FROM normals.station GROUP BY 1, 2, 3
)
SELECT year, sum(departure * cos(radians(band * 5 - 87.5))) / sum(cos(radians(band * 5 - 87.5))) AS departure,
       count(*) AS cells, CAST(sum(stations) AS BIGINT) AS stations
FROM cells GROUP BY year
