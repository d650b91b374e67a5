-- The returns on the market's latest 60 dates, of the tickers that have them all and that vary.
-- uses: priced
WITH latest AS (SELECT DISTINCT date FROM priced WHERE r IS NOT NULL ORDER BY date DESC LIMIT 60)
SELECT ticker, date, r
FROM priced SEMI JOIN latest USING (date)
WINDOW w AS (PARTITION BY ticker)
QUALIFY count(r) OVER w = (SELECT count(*) FROM latest) AND min(r) OVER w < max(r) OVER w
