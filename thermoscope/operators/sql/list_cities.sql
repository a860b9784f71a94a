-- uses: history
SELECT DISTINCT City FROM history
