-- uses: indicator_table_of_rebased_bars
SELECT enriched.*, factor, factor_source
FROM indicator_table_of_rebased_bars AS enriched JOIN rebased_bars USING (ticker, date)
