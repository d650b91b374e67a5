-- The correlation of every two tickers of one sector, in both directions.
-- uses: recent_returns
WITH members AS (FROM recent_returns JOIN ticker_sectors USING (ticker))
SELECT own.ticker, other.ticker AS peer, sector, corr(own.r, other.r) AS correlation
FROM members AS own JOIN members AS other USING (sector, date)
WHERE own.ticker <> other.ticker
GROUP BY ALL
