-- uses: smoothed
SELECT ticker, date, ema12, ema26 FROM smoothed
