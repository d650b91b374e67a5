-- uses: priced, trade_levels, macd_signals
SELECT trade.ticker, trade.date, trade.close, stop_price, target_price,
       CASE WHEN later.n IS NULL THEN 'open'
            WHEN later.low > 0 AND later.low <= stop_price THEN 'stop' ELSE 'target' END AS outcome,
       later.date AS exit_date,
       later.n - trade.n AS sessions_held
FROM trade_levels AS trade
SEMI JOIN (FROM macd_signals WHERE signal = 'golden_cross') USING (ticker, date)
LEFT JOIN priced AS later
    ON later.ticker = trade.ticker AND later.n > trade.n
    AND (later.low > 0 AND later.low <= stop_price OR later.high >= target_price)
QUALIFY row_number() OVER (PARTITION BY trade.ticker, trade.date ORDER BY later.n) = 1
