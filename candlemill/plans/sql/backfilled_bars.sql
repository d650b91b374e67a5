-- The listed tickers' CSV bars, with fetched bars on the other dates.
-- uses: history_csv_import, daily_feed_clean, watchlist_parse
SELECT *
FROM (
    SELECT *, 'stored' AS origin FROM history_csv_import
    UNION ALL
    SELECT * EXCLUDE (seq), 'fetched'
    FROM daily_feed_clean ANTI JOIN history_csv_import USING (ticker, date)
) SEMI JOIN watchlist_parse USING (ticker)
