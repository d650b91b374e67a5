-- uses: series, macd_lines
WITH compared AS (
    SELECT *, lag(macd_hist, 2) OVER w AS earlier_hist, lag(volume, 2) OVER w AS earlier_volume,
           (macd_hist - earlier_hist) / close * 100 AS score
    FROM series JOIN macd_lines USING (ticker, date)
    WINDOW w AS (PARTITION BY ticker ORDER BY date)
)
SELECT date, (row_number() OVER (PARTITION BY date ORDER BY score DESC, ticker))::INT AS place,
       ticker, score, macd_hist, earlier_hist, volume, earlier_volume
FROM compared
WHERE macd_hist > earlier_hist AND volume > earlier_volume
QUALIFY place <= 3
