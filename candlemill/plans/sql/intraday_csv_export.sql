-- uses: intraday_refresh
SELECT * EXCLUDE (origin) FROM intraday_refresh
