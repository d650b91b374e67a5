-- uses: indicator_table
SELECT ticker,
       max(date) AS last_date,
       last(close ORDER BY date) AS close,
       count(*) AS sessions,
       count(*) FILTER (close > ma25 AND ma25 > ma75 AND ma75 > ma200) AS perfect_order_sessions,
       count(*) FILTER (macd_hist > 0) AS positive_hist_sessions,
       min(rsi14) AS rsi_min,
       max(rsi14) AS rsi_max,
       last(rsi14 ORDER BY date) AS rsi_last,
       first(macd_hist ORDER BY date) AS hist_first,
       last(macd_hist ORDER BY date) AS hist_last,
       last(round_even((week52_high - close) * 100, 0) / 100 + 0 ORDER BY date) AS gap_to_high
FROM (FROM indicator_table QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date DESC) <= 30)
GROUP BY ticker
