-- uses: daily_refresh
SELECT * FROM daily_refresh
