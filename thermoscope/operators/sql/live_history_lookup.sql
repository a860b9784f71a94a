-- uses: history, station_base, polls, live_history
SELECT * FROM live_history
ORDER BY "timestamp" DESC NULLS LAST, location_name, latitude_numeric, longitude_numeric
LIMIT 100
