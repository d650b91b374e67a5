-- uses: judged_feed
WITH newest AS (
    FROM judged_feed
    WHERE isfinite(close) AND isfinite(adj_close) AND close >= 0.01 AND adj_close >= 0.01
    QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY ticker)
), factors AS (
    SELECT ticker, date, first(adj_close / close ORDER BY seq) AS factor FROM newest GROUP BY ALL
), steps AS (
    SELECT ticker, date, lag(date) OVER w AS previous_date, factor / lag(factor) OVER w AS ratio
    FROM factors
    WINDOW w AS (PARTITION BY ticker ORDER BY date)
)
SELECT *,
       CASE WHEN ratio >= 1.4 THEN 'split' WHEN ratio <= 0.7 THEN 'reverse_split'
            WHEN ratio > 1 THEN 'dividend' ELSE 'other' END AS kind
FROM steps
WHERE ratio > 1.001 OR ratio < 0.999
