-- uses: sectored, trend_labels
WITH marked AS (
    SELECT ticker, sector, n, trend_status,
           n - row_number() OVER (PARTITION BY ticker, trend_status ORDER BY n) AS phase
    FROM sectored JOIN trend_labels USING (ticker, date)
), phases AS (
    SELECT sector, trend_status AS from_status, count(*) AS sessions,
           lead(trend_status, 1, 'ongoing') OVER (PARTITION BY ticker ORDER BY min(n)) AS to_status
    FROM marked
    GROUP BY ticker, sector, trend_status, phase
)
SELECT sector, from_status, to_status,
       count(*) AS phases, avg(sessions) AS mean_sessions, max(sessions) AS max_sessions,
       count(*) / sum(count(*)) OVER (PARTITION BY sector, from_status) AS phase_share
FROM phases
GROUP BY sector, from_status, to_status
