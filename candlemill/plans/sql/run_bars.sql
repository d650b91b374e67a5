-- The listed tickers' merged bars after each run, as one series per run date and ticker.
-- uses: series, judged_feed, fetched_bars, watchlist_parse
SELECT runs.run_date || bars.ticker AS ticker, date, open, high, low, close, volume, adj_close
FROM (FROM series UNION ALL BY NAME FROM fetched_bars) AS bars
SEMI JOIN watchlist_parse USING (ticker)
JOIN (SELECT DISTINCT run_date FROM judged_feed) AS runs
    ON bars.seq IS NULL OR bars.run_date <= runs.run_date
QUALIFY row_number()
    OVER (PARTITION BY runs.run_date, bars.ticker, date ORDER BY seq NULLS FIRST) = 1
