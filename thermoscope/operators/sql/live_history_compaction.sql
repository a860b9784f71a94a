-- uses: history, station_base, polls, live_history
SELECT * FROM live_history
