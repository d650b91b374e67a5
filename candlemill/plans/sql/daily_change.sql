-- uses: series
SELECT ticker, date, close,
       printf('%.2f', close - previous)::DOUBLE + 0 AS change,
       if(previous > 0, printf('%.2f', (close - previous) / previous * 100)::DOUBLE + 0, 0)
           AS change_pct
FROM (
    SELECT *, lag(close, 1, close) OVER (PARTITION BY ticker ORDER BY date) AS previous FROM series
)
