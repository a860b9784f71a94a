-- uses: history
SELECT City, Country, latitude_numeric, longitude_numeric,
       avg(temperature) AS mean_temperature, stddev_samp(temperature) AS stddev_temperature
FROM history
GROUP BY 1, 2, 3, 4
HAVING stddev_samp(temperature) IS NOT NULL
