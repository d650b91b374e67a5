-- uses: watchlist_parse, indicator_table, trend_labels, priced
WITH readings AS (
    SELECT i.*, p.r, t.ma25_div_pct,
           t.trend_status LIKE 'Bullish%' AS rising, t.trend_status LIKE 'Bearish%' AS falling
    FROM indicator_table i
    JOIN priced p USING (ticker, date)
    JOIN trend_labels t USING (ticker, date)
    WHERE ticker IN (SELECT ticker FROM watchlist_parse)
), scored AS (
    SELECT ticker, date, r,
           if(atr14 > 0,
              if(rising, 1, 0) + if(rising AND ma75 > ma200, 1, 0)
              + if(rising AND week52_high - close <= atr14, 1, 0)
              - if(falling, 1, 0) - if(falling AND ma75 < ma200, 1, 0)
              + coalesce(sign(macd_hist), 0)
              + if(rsi14 <= 30, 1, 0) - if(rsi14 >= 70, 1, 0)
              + if(ma25_div_pct <= -5, 1, 0) - if(ma25_div_pct >= 5, 1, 0), 0) AS score
    FROM readings
), followed AS (
    SELECT *, coalesce(last_value(if(abs(score) >= 2, score > 0, NULL) IGNORE NULLS) OVER (
                  PARTITION BY ticker ORDER BY date
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS held
    FROM scored
), dated AS (
    SELECT date, count(*) FILTER (held) AS positions,
           count(*) FILTER (NOT held AND score >= 2) AS entries,
           count(*) FILTER (held AND score <= -2) AS exits,
           coalesce(avg(r) FILTER (held), 0) AS strategy_return,
           coalesce(avg(r), 0) AS benchmark_return
    FROM followed GROUP BY date
), valued AS (
    SELECT *, product(1 + strategy_return) OVER (ORDER BY date) AS strategy_value,
           product(1 + benchmark_return) OVER (ORDER BY date) AS benchmark_value
    FROM dated
)
SELECT *, strategy_value / max(strategy_value) OVER (ORDER BY date) AS share_of_peak FROM valued
