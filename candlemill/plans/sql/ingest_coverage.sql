-- uses: stream_intraday_refresh, watchlist_parse
WITH saved AS (
    SELECT ticker, max(delivery_id) AS delivery_id, count(delivery_id) AS rows_saved
    FROM watchlist_parse LEFT JOIN stream_intraday_refresh USING (ticker)
    GROUP BY ticker
)
SELECT *,
       CASE WHEN rows_saved > 0 THEN 'saved'
            WHEN ticker IN (SELECT ticker FROM intraday_feed) THEN 'no_valid_rows'
            ELSE 'no_feed' END AS outcome,
       count(*) FILTER (rows_saved > 0) OVER () AS tickers_saved,
       count(*) OVER () AS tickers_listed
FROM saved
