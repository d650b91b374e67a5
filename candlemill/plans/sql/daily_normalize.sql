-- uses: fetched_bars
SELECT * EXCLUDE (run_date)
FROM fetched_bars JOIN (SELECT DISTINCT seq, delivery_id FROM daily_feed) USING (seq)
