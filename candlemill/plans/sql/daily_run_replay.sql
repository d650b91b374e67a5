-- uses: series, history_status_of_run_bars
WITH statuses AS (
    SELECT left(ticker, 10)::DATE AS run_date, * REPLACE (substr(ticker, 11) AS ticker)
    FROM history_status_of_run_bars
)
SELECT run_date, ticker, row_count,
       row_count - coalesce(lag(row_count) OVER (PARTITION BY ticker ORDER BY run_date), kept, 0)
           AS rows_added,
       last_date, close, ma200, rsi14, week52_high
FROM statuses LEFT JOIN (SELECT ticker, count(*) AS kept FROM series GROUP BY ticker) USING (ticker)
