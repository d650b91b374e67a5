-- uses: finite_history, fetched_bars
SELECT ticker, date, open, high, low, close, volume, adj_close, row_id,
       seq IS NOT NULL AS is_new, seq
FROM (FROM finite_history WHERE close > 0 UNION ALL BY NAME FROM fetched_bars)
