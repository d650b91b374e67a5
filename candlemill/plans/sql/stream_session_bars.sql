-- uses: intraday_feed_clean
SELECT ticker, datetime::DATE AS date,
       first(open ORDER BY datetime) FILTER (open IS NOT NULL) AS open,
       max(high) AS high, min(low) AS low, last(close ORDER BY datetime) AS close,
       sum(volume)::BIGINT AS volume, count(*) AS bars, max(datetime) AS last_datetime
FROM intraday_feed_clean
GROUP BY ticker, date
