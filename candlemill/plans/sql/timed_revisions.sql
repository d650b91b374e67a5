-- Every intraday feed row that has a time, in Tokyo time and rounded. Valid ones have close > 0.
SELECT DISTINCT ticker,
       date_trunc('second', coalesce(make_timestamp(epoch_us(ts)) + INTERVAL 9 HOUR, ts_local))
           AS datetime,
       if(isfinite(open) AND open > 0, printf('%.2f', open)::DOUBLE, NULL) AS open,
       if(isfinite(high) AND high > 0, printf('%.2f', high)::DOUBLE, NULL) AS high,
       if(isfinite(low) AND low > 0, printf('%.2f', low)::DOUBLE, NULL) AS low,
       if(isfinite(close) AND close > 0, printf('%.2f', close)::DOUBLE, NULL) AS close,
       coalesce(try_cast(trunc(volume) AS BIGINT), 0) AS volume,
       seq, delivery_id, make_timestamp(epoch_us(fetched_at)) AS fetched_at
FROM intraday_feed
WHERE ts IS NOT NULL OR ts_local IS NOT NULL
