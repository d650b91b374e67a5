-- Each series row with its position n, its price basis x and its return r.
-- uses: series
WITH based AS (
    SELECT *,
           row_number() OVER (PARTITION BY ticker ORDER BY date) AS n,
           row_number() OVER (PARTITION BY ticker ORDER BY date DESC) - 1 AS sessions_back,
           if(count(adj_close) OVER (PARTITION BY ticker) > 0, adj_close, close) AS x
    FROM series
), paired AS (
    SELECT *, lag(x) OVER (PARTITION BY ticker ORDER BY date) AS previous_x FROM based
)
SELECT *, if(x > 0 AND previous_x > 0, x / previous_x - 1, NULL) AS r FROM paired
