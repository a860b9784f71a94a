-- uses: history, trends
SELECT latitude_band, avg(warming_rate_per_decade) AS avg_warming_rate, count(*) AS num_cities
FROM trends GROUP BY 1
