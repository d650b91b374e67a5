-- uses: history_merge
SELECT ticker,
       CASE WHEN count(adj_close) FILTER (origin = 'stored') > 0 THEN 'adj_close'
            WHEN count(*) FILTER (origin = 'stored') > 0 THEN 'close' END AS basis_before,
       if(count(adj_close) > 0, 'adj_close', 'close') AS basis_after,
       count(*) AS row_count,
       count(*) - count(x) AS rows_without_price,
       min(date) FILTER (x IS NOT NULL) AS first_price_date
FROM (
    SELECT *, if(count(adj_close) OVER (PARTITION BY ticker) > 0, adj_close, close) AS x
    FROM history_merge
)
GROUP BY ticker
