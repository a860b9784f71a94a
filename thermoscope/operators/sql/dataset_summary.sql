-- uses: history
SELECT count(*) AS total_records,
       count(DISTINCT (coalesce(City, chr(0) || 'null'), coalesce(Country, chr(0) || 'null'))) AS num_cities,
       count(DISTINCT year) AS num_years,
       CASE WHEN count(DISTINCT (coalesce(City, chr(0) || 'null'), coalesce(Country, chr(0) || 'null'))) > 0
            THEN count(*) / count(DISTINCT (coalesce(City, chr(0) || 'null'), coalesce(Country, chr(0) || 'null'))) END
           AS records_per_city
FROM history
