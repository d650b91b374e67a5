-- uses: timed_revisions, watchlist_parse
WITH recent AS (
    FROM timed_revisions SEMI JOIN watchlist_parse USING (ticker)
    QUALIFY dense_rank() OVER (PARTITION BY ticker, delivery_id ORDER BY datetime::DATE DESC) <= 5
), fetched AS (
    SELECT ticker, datetime, open, high, low, close, volume, delivery_id
    FROM recent
    WHERE close > 0
    QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY ticker)
        AND seq = max(seq) OVER (PARTITION BY ticker, delivery_id, datetime)
)
SELECT * FROM fetched
UNION ALL BY NAME
SELECT * FROM intraday_snapshot ANTI JOIN fetched USING (ticker)
