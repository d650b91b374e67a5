-- Each series row with the highest high of the 252 rows before it.
-- uses: priced
SELECT *, max(high) OVER w AS prior_high, count(high) OVER w AS prior_highs
FROM priced
WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 252 PRECEDING AND 1 PRECEDING)
