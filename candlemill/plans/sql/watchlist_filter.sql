-- uses: series, watchlist_parse
SELECT * FROM series SEMI JOIN watchlist_parse USING (ticker)
