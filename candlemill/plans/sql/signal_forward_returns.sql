-- uses: priced, indicator_table, macd_signals, week52_breakouts
WITH signals AS (
    SELECT ticker, date, 'all' AS signal FROM priced
    UNION ALL SELECT ticker, date, 'overheated' FROM indicator_table WHERE rsi14 >= 70
    UNION ALL SELECT ticker, date, 'oversold' FROM indicator_table WHERE rsi14 <= 30
    UNION ALL SELECT ticker, date, 'perfect_order' FROM indicator_table
              WHERE close > ma25 AND ma25 > ma75 AND ma75 > ma200
    UNION ALL SELECT ticker, date, signal FROM macd_signals WHERE signal = 'golden_cross'
    UNION ALL SELECT ticker, date, 'breakout' FROM week52_breakouts
), outcomes AS (
    SELECT signal, horizon, later.x / now.x - 1 AS gain
    FROM (SELECT *, unnest([1, 5, 25]) AS horizon FROM signals JOIN priced USING (ticker, date))
        AS now
    JOIN priced AS later ON later.ticker = now.ticker AND later.n = now.n + horizon
    WHERE now.x > 0 AND later.x > 0
)
SELECT signal, horizon, count(*) AS cases, avg(gain) AS mean_return, median(gain) AS median_return,
       count(*) FILTER (gain > 0) / count(*) AS up_share
FROM outcomes
GROUP BY signal, horizon
