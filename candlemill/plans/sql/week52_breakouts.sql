-- uses: prior_highs
SELECT ticker, date, close, prior_high,
       (close - prior_high) / prior_high * 100 AS excess_pct,
       if(prior_highs = 252, 'full', 'partial') AS confidence,
       n - lag(n) OVER (PARTITION BY ticker ORDER BY date) AS sessions_since_last
FROM prior_highs
WHERE prior_high > 0 AND close > prior_high
