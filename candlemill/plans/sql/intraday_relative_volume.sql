-- uses: intraday_feed_clean
WITH mornings AS (
    SELECT ticker, datetime::DATE AS date,
           coalesce(sum(volume) FILTER (volume > 0 AND datetime::TIME < TIME '11:20:00'), 0)::BIGINT
               AS morning_volume
    FROM intraday_feed_clean
    GROUP BY ticker, date
)
SELECT *,
       avg(morning_volume) OVER w AS usual_volume,
       count(*) OVER w AS sessions_compared,
       morning_volume / nullif(usual_volume, 0) AS relative_volume
FROM mornings
WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
