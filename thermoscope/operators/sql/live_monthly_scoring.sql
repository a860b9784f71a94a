-- uses: history, station_base, polls, month_base, point_station, monthly_scored
SELECT * FROM monthly_scored
