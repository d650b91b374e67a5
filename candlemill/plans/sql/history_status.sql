-- uses: indicator_table
SELECT ticker,
       count(*) OVER (PARTITION BY ticker) AS row_count,
       min(date) OVER (PARTITION BY ticker) AS first_date,
       date AS last_date, close, week52_high, rsi14, ma200
FROM indicator_table
QUALIFY date = max(date) OVER (PARTITION BY ticker)
