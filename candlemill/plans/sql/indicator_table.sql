-- uses: series, moving_averages, wilder_rsi, macd_lines
-- uses: bollinger_bands, average_true_range, week52_highs
SELECT ticker, date, open, high, low, close, volume, adj_close, ma5, ma25, ma75, ma200,
       rsi14, macd, macd_signal, macd_hist, bb_upper, bb_mid, bb_lower, atr14,
       week52_high, week52_high_confidence
FROM series
JOIN moving_averages USING (ticker, date)
JOIN wilder_rsi USING (ticker, date)
JOIN macd_lines USING (ticker, date)
JOIN bollinger_bands USING (ticker, date)
JOIN average_true_range USING (ticker, date)
JOIN week52_highs USING (ticker, date)
