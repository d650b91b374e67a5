-- uses: backfilled_bars, indicator_table_of_backfilled_bars
SELECT enriched.*, origin
FROM indicator_table_of_backfilled_bars AS enriched JOIN backfilled_bars USING (ticker, date)
