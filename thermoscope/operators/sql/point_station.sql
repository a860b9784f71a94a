SELECT latitude, longitude, b.City, b.Country, b.latitude_numeric, b.longitude_numeric
FROM (SELECT latitude, longitude FROM weather_polls UNION SELECT latitude, longitude FROM forecast_payloads) p, station_base b
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY latitude, longitude ORDER BY
    sqrt((latitude - latitude_numeric) ^ 2 + (longitude - longitude_numeric) ^ 2),
    City NULLS FIRST, Country NULLS FIRST, latitude_numeric, longitude_numeric) = 1
