-- uses: history
SELECT DISTINCT year FROM history
