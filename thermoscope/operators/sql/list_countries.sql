-- uses: history
SELECT DISTINCT Country FROM history
