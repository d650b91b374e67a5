-- uses: indicator_table_of_intraday_series
SELECT ticker, date AS datetime, count(*) OVER (PARTITION BY ticker) AS bars,
       close, ma25, rsi14, macd, macd_signal, macd_hist
FROM indicator_table_of_intraday_series
QUALIFY date = max(date) OVER (PARTITION BY ticker)
