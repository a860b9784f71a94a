-- uses: history, trends
SELECT * FROM trends
