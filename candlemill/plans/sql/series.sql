-- One bar per ticker and date from the store: the first row with a finite, positive close.
-- uses: finite_history
SELECT ticker, date, open, high, low, close, volume, adj_close
FROM finite_history
WHERE close > 0
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY row_id) = 1
