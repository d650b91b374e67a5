-- uses: priced, moving_averages
SELECT ticker, min(date) AS start_date, max(date) AS end_date, count(*) AS sessions,
       min(sessions_back) = 0 AS is_current
FROM (
    SELECT *, n - row_number() OVER (PARTITION BY ticker ORDER BY date) AS spell
    FROM priced JOIN moving_averages USING (ticker, date)
    WHERE close > ma25 AND ma25 > ma75 AND ma75 > ma200
)
GROUP BY ticker, spell
