-- What a reader finds in each store after each day's run.
-- uses: series, judged_feed, fetched_bars, timed_revisions, watchlist_parse
WITH daily_runs AS (
    SELECT DISTINCT 'history' AS store, run_date AS run FROM judged_feed
), intraday_runs AS (
    SELECT DISTINCT 'snapshot' AS store,
           (make_timestamp(epoch_us(fetched_at)) + INTERVAL 9 HOUR)::DATE AS run
    FROM intraday_feed
), days AS (
    SELECT store, run, ticker, close
    FROM (FROM series UNION ALL BY NAME FROM fetched_bars SEMI JOIN watchlist_parse USING (ticker))
    JOIN daily_runs ON seq IS NULL OR run_date <= run
    QUALIFY row_number() OVER (PARTITION BY run, ticker, date ORDER BY seq NULLS FIRST) = 1
), recent AS (
    FROM timed_revisions SEMI JOIN watchlist_parse USING (ticker)
    JOIN intraday_runs ON (fetched_at + INTERVAL 9 HOUR)::DATE <= run
    QUALIFY dense_rank()
        OVER (PARTITION BY run, ticker, delivery_id ORDER BY datetime::DATE DESC) <= 5
), fetched AS (
    SELECT store, run, ticker, close
    FROM recent
    WHERE close > 0
    QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY run, ticker)
        AND seq = max(seq) OVER (PARTITION BY run, ticker, delivery_id, datetime)
), kept AS (
    FROM (SELECT store, run, ticker, close FROM intraday_snapshot, intraday_runs)
    ANTI JOIN fetched USING (run, ticker)
)
SELECT store, run AS run_date, count(DISTINCT ticker) AS tickers, count(ticker) AS live_rows,
       coalesce(sum(close), 0) AS close_sum
FROM (FROM daily_runs UNION ALL FROM intraday_runs)
LEFT JOIN (FROM days UNION ALL FROM fetched UNION ALL FROM kept) USING (store, run)
GROUP BY ALL
