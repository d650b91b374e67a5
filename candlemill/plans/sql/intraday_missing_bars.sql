-- uses: intraday_feed_clean
WITH sessions AS (
    SELECT ticker, datetime::DATE AS date, list(datetime) AS times,
           max(max(datetime)) OVER (PARTITION BY ticker) AS latest
    FROM intraday_feed_clean
    GROUP BY ticker, date
), slots AS (
    SELECT *, date + to_minutes(minutes) AS slot, list_contains(times, slot) AS is_filled
    FROM (
        SELECT *, unnest(generate_series(540, 690, 15) || generate_series(750, 915, 15)) AS minutes
        FROM sessions
    )
)
SELECT ticker, date,
       count(*) FILTER (slot <= latest) AS slots_due,
       count(*) FILTER (is_filled) AS slots_filled,
       max(len(times)) - slots_filled AS off_grid_bars,
       coalesce(list(strftime(slot, '%H:%M') ORDER BY slot)
                    FILTER (slot <= latest AND NOT is_filled), []) AS missing_slots
FROM slots
GROUP BY ticker, date
