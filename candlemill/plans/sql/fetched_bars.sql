-- Every valid daily feed row, rounded.
-- uses: judged_feed
SELECT ticker, date,
       printf('%.2f', raw.open)::DOUBLE AS open,
       printf('%.2f', raw.high)::DOUBLE + 0 AS high,
       printf('%.2f', raw.low)::DOUBLE + 0 AS low,
       printf('%.2f', raw.close)::DOUBLE AS close,
       coalesce(try_cast(trunc(raw.volume) AS BIGINT), 0) AS volume,
       printf('%.2f', if(isfinite(raw.adj_close) AND raw.adj_close > 0, raw.adj_close, raw.close))
           ::DOUBLE AS adj_close,
       seq, run_date
FROM judged_feed AS raw
WHERE reason IS NULL
