-- uses: indicator_table, daily_change, trend_labels
SELECT ticker, date, bars.close, change, change_pct, volume, ma5, bars.ma25, bars.ma75, ma200,
       ma25_div_pct, rsi14, macd, macd_signal, macd_hist, bb_upper, bb_mid, bb_lower, atr14,
       trend_status, week52_high, week52_high_confidence
FROM indicator_table AS bars
JOIN daily_change USING (ticker, date)
JOIN trend_labels USING (ticker, date)
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date DESC) <= 3
