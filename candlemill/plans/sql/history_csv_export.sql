-- uses: indicator_table
SELECT ticker,
       'date,open,high,low,close,volume,adj_close,ma5,ma25,ma75,ma200,rsi14,macd,macd_signal,'
           || 'macd_hist,bb_upper,bb_mid,bb_lower,atr14,week52_high,week52_high_confidence'
           AS header,
       count(*) AS row_count,
       min(date) AS first_date,
       max(date) AS last_date,
       last(close ORDER BY date) AS last_close,
       sum(17 - list_count([open, high, low, volume, adj_close, ma5, ma25, ma75, ma200, macd,
                            macd_signal, macd_hist, bb_upper, bb_mid, bb_lower, atr14,
                            week52_high]))::BIGINT AS empty_fields
FROM indicator_table
GROUP BY ticker
