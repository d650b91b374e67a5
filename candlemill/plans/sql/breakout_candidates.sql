-- uses: trend_labels, week52_highs
SELECT ticker, date, close, week52_high, week52_high_confidence,
       (week52_high - close) / week52_high * 100 AS gap_pct,
       row_number() OVER (ORDER BY gap_pct, ticker) AS place
FROM trend_labels JOIN week52_highs USING (ticker, date)
WHERE date = (SELECT max(date) FROM trend_labels)
  AND close > ma25 AND ma25 > ma75 AND week52_high > 0
