-- The 15-minute bars in the shape of a daily series, with the bar time as its date.
-- uses: intraday_feed_clean
SELECT ticker, datetime AS date, open, high, low, close, volume, close AS adj_close
FROM intraday_feed_clean
