-- uses: trade_levels, bollinger_bands
SELECT ticker, date, close, atr14, stop_price, target_price, 200 * atr14 / close AS risk_pct,
       bb_lower AS support, bb_upper AS resistance
FROM trade_levels JOIN bollinger_bands USING (ticker, date)
WHERE sessions_back = 0
