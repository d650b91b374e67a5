WITH landed AS (
    SELECT 'daily' AS feed, seq, ticker, delivery_id, fetched_at, close FROM daily_feed
    UNION
    SELECT 'intraday', seq, ticker, delivery_id, fetched_at, close FROM intraday_feed
), deliveries AS (
    SELECT feed, date_trunc('hour', make_timestamp(epoch_us(fetched_at))) AS hour_start,
           count(*) AS bars,
           count(*) FILTER ((isfinite(close) AND close > 0) IS NOT TRUE) AS bad_bars
    FROM landed
    GROUP BY feed, hour_start, ticker, delivery_id
)
SELECT feed, hour_start, sum(bars)::BIGINT AS bars, sum(bad_bars)::BIGINT AS bad_bars,
       count(*) AS deliveries, count(*) FILTER (bad_bars = bars) AS failed_deliveries
FROM deliveries
GROUP BY feed, hour_start
