-- uses: series
SELECT ticker, date,
       round_even(highest * 100, 0) / 100 + 0 AS week52_high,
       if(highs = 252, 'full', 'partial') AS week52_high_confidence
FROM (
    SELECT ticker, date, max(high) OVER w AS highest, count(high) OVER w AS highs
    FROM series
    WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS 251 PRECEDING)
)
