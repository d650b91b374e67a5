-- uses: smoothed
SELECT ticker, date,
       round_even((ema12 - ema26) * 100, 0) / 100 + 0 AS macd,
       round_even(signal * 100, 0) / 100 + 0 AS macd_signal,
       round_even((ema12 - ema26 - signal) * 100, 0) / 100 + 0 AS macd_hist
FROM smoothed
