-- uses: history, trends
SELECT City, Country, latitude_numeric, correlation, temp_stddev, year_stddev, first_year, last_year,
       mean_temp, num_years, round(warming_rate_per_decade, 4) AS warming_rate_per_decade
FROM trends WHERE round(warming_rate_per_decade, 4) < 0
ORDER BY round(warming_rate_per_decade, 4) ASC, City ASC NULLS LAST, Country ASC NULLS LAST,
         latitude_numeric ASC NULLS LAST
LIMIT 20
