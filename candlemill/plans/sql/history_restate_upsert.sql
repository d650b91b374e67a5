-- uses: series, fetched_bars
WITH newest AS (
    SELECT * EXCLUDE (seq, run_date)
    FROM fetched_bars
    WHERE close > 0
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY seq DESC) = 1
)
SELECT f.*,
       CASE WHEN s.close IS NULL THEN 'inserted'
            WHEN s.open = f.open AND s.high = f.high AND s.low = f.low AND s.close = f.close
                 AND s.volume = f.volume AND s.adj_close = f.adj_close THEN 'confirmed'
            ELSE 'updated' END AS outcome
FROM newest AS f LEFT JOIN series AS s USING (ticker, date)
UNION ALL
SELECT *, 'kept' FROM series ANTI JOIN newest USING (ticker, date)
