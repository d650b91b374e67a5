-- uses: indicator_table, watchlist_parse
SELECT *, (row_number() OVER (PARTITION BY ticker ORDER BY date DESC) - 1)::INT AS sessions_back
FROM indicator_table SEMI JOIN watchlist_parse USING (ticker)
QUALIFY sessions_back < 30
