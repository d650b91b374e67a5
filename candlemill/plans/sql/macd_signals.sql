-- uses: series, macd_lines
SELECT ticker, date,
       CASE WHEN macd_hist > 0 AND last_side < 0 THEN 'golden_cross'
            WHEN macd_hist > previous_hist AND previous_hist > 0 THEN 'accelerating' END AS signal,
       close, macd_hist, previous_hist
FROM (
    SELECT *, last_value(macd_hist) OVER w AS previous_hist,
           last_value(nullif(macd_hist, 0) IGNORE NULLS) OVER w AS last_side
    FROM series JOIN macd_lines USING (ticker, date)
    WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
WHERE signal IS NOT NULL
