-- uses: fetched_bars
SELECT * EXCLUDE (run_date)
FROM fetched_bars
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY seq) = 1
