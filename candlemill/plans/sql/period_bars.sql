-- uses: series
SELECT ticker, grain, date_trunc(grain, date)::DATE AS period_start,
       max(date) AS last_date,
       first(open ORDER BY date) FILTER (open > 0) AS open,
       max(high) FILTER (high > 0) AS high,
       min(low) FILTER (low > 0) AS low,
       last(close ORDER BY date) AS close,
       coalesce(sum(volume) FILTER (volume > 0), 0)::BIGINT AS volume,
       count(*) AS sessions
FROM (SELECT *, unnest(['week', 'month']) AS grain FROM series)
GROUP BY ticker, grain, period_start
