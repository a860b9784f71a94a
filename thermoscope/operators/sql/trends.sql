-- uses: history
SELECT City, Country, latitude_numeric,
       CASE WHEN stddev_samp(temperature) > 0 AND stddev_samp(year) > 0
            THEN covar_samp(year, temperature) / (stddev_samp(temperature) * stddev_samp(year)) END AS correlation,
       stddev_samp(temperature) AS temp_stddev, stddev_samp(year) AS year_stddev,
       min(year) AS first_year, max(year) AS last_year, avg(temperature) AS mean_temp,
       count(*) AS num_years,
       CASE WHEN var_pop(year) > 0 THEN covar_pop(year, temperature) / var_pop(year) * 10 END
           AS warming_rate_per_decade,
       CASE WHEN latitude_numeric IS NULL THEN NULL
            WHEN latitude_numeric >= 60 THEN 'Arctic (60°+)'
            WHEN latitude_numeric >= 30 THEN 'Northern Temperate (30-60°)'
            WHEN latitude_numeric >= 0 THEN 'Tropical North (0-30°)'
            WHEN latitude_numeric >= -30 THEN 'Tropical South (0-30°)'
            WHEN latitude_numeric >= -60 THEN 'Southern Temperate (30-60°)'
            ELSE 'Antarctic (60°-)' END AS latitude_band
FROM history
GROUP BY 1, 2, 3
HAVING count(*) >= 30 AND var_pop(year) > 0
