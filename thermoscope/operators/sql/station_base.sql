SELECT City, Country, latitude_numeric, longitude_numeric, avg(temperature) AS m,
       stddev_samp(temperature) AS s
FROM history GROUP BY 1, 2, 3, 4
HAVING stddev_samp(temperature) IS NOT NULL AND latitude_numeric IS NOT NULL AND longitude_numeric IS NOT NULL
