-- uses: timed_revisions
WITH marked AS (
    SELECT *, (open, high, low, close, volume) IS DISTINCT FROM
              lag((open, high, low, close, volume))
                  OVER (PARTITION BY ticker, datetime ORDER BY seq) AS differs
    FROM timed_revisions
    WHERE close > 0
), numbered AS (
    SELECT *,
           count(*) FILTER (differs) OVER (PARTITION BY ticker, datetime ORDER BY seq) AS version_no
    FROM marked
), versions AS (
    SELECT ticker, datetime, version_no, open, high, low, close, volume,
           first(fetched_at ORDER BY seq) AS valid_from, count(*) AS times_seen
    FROM numbered
    GROUP BY ALL
)
SELECT * EXCLUDE (times_seen),
       lead(valid_from) OVER (PARTITION BY ticker, datetime ORDER BY version_no) AS valid_to,
       times_seen
FROM versions
