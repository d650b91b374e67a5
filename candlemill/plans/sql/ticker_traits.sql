-- The traits by which tickers are sorted into styles.
-- uses: priced, trend_labels
SELECT ticker,
       median(abs(r)) AS typical_move,
       count(*) FILTER (trend_status LIKE 'Bullish%') / count(*) AS bullish_share,
       avg(ln(1 + if(volume > 0, volume, 0)::DOUBLE)) AS log_volume
FROM priced JOIN trend_labels USING (ticker, date)
GROUP BY ticker
HAVING count(r) >= 25
