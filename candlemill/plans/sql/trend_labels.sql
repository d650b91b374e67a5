-- uses: series, moving_averages
SELECT ticker, date, close, ma25, ma75,
       if(ma25 > 0, printf('%.2f', (close - ma25) / ma25 * 100)::DOUBLE + 0, 0) AS ma25_div_pct,
       CASE WHEN close > ma25 AND ma25 > ma75 THEN 'Bullish (上昇基調)'
            WHEN close < ma25 AND ma25 < ma75 THEN 'Bearish (下降基調)'
            ELSE 'Range (保ち合い)' END AS trend_status
FROM series JOIN moving_averages USING (ticker, date)
