-- uses: series, fetched_bars
SELECT *
FROM (
    SELECT ticker, date,
           unnest(['open', 'high', 'low', 'close', 'volume', 'adj_close']) AS field_name,
           unnest([s.open, s.high, s.low, s.close, s.volume, s.adj_close]) AS stored_value,
           unnest([f.open, f.high, f.low, f.close, f.volume, f.adj_close]) AS fetched_value,
           seq
    FROM series AS s
    JOIN (
        FROM fetched_bars
        QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY seq DESC) = 1
    ) AS f USING (ticker, date)
)
WHERE stored_value IS DISTINCT FROM fetched_value
