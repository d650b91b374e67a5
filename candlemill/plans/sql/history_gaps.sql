-- uses: series
WITH calendar AS (
    SELECT date, row_number() OVER (ORDER BY date) AS day_no FROM series GROUP BY date
), missed AS (
    SELECT ticker, date, day_no - row_number() OVER (PARTITION BY ticker ORDER BY date) AS run
    FROM (SELECT ticker, min(date) AS first_date FROM series GROUP BY ticker)
    JOIN calendar ON date > first_date
    ANTI JOIN series USING (ticker, date)
)
SELECT ticker, min(date) AS gap_start, max(date) AS gap_end, count(*) AS sessions_missing,
       max(date) = (SELECT max(date) FROM calendar) AS is_stale_end
FROM missed
GROUP BY ticker, run
