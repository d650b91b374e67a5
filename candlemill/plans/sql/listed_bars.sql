-- The merged bars of the listed tickers.
-- uses: history_merge, watchlist_parse
SELECT * EXCLUDE (origin) FROM history_merge SEMI JOIN watchlist_parse USING (ticker)
