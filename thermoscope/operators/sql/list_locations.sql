-- uses: history, readings, snapshot
SELECT DISTINCT location_name FROM snapshot
