-- uses: history
WITH per_city AS (
    SELECT CASE WHEN latitude_numeric > 0 THEN 'Northern' ELSE 'Southern' END AS hemisphere, City, Country,
           count(*) AS n, var_pop(year) AS vy, covar_pop(year, temperature) AS cv
    FROM history WHERE latitude_numeric IS NOT NULL AND latitude_numeric <> 0
    GROUP BY 1, 2, 3
)
SELECT hemisphere, avg(cv / vy * 10) AS avg_warming_rate, count(*) AS num_cities
FROM per_city WHERE n >= 30 AND vy > 0
GROUP BY 1
