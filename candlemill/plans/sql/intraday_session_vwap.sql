-- uses: intraday_feed_clean
SELECT ticker, datetime, close,
       (sum(traded) OVER w)::BIGINT AS session_volume,
       sum(typical * traded) OVER w / nullif(sum(traded) OVER w, 0) AS vwap,
       max(high) OVER w AS session_high,
       min(low) OVER w AS session_low
FROM (
    SELECT *, if(volume > 0, volume, 0) AS traded,
           if(high IS NULL OR low IS NULL, close, (high + low + close) / 3) AS typical
    FROM intraday_feed_clean
)
WINDOW w AS (PARTITION BY ticker, datetime::DATE ORDER BY datetime)
