-- uses: stream_intraday_refresh
SELECT * EXCLUDE (delivery_id), if(delivery_id IS NULL, 'kept', 'fetched') AS origin
FROM stream_intraday_refresh
