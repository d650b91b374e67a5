-- The stored rows, with NaN and the infinities as null.
SELECT row_id, ticker, date,
       if(isfinite(open), open, NULL) AS open,
       if(isfinite(high), high, NULL) AS high,
       if(isfinite(low), low, NULL) AS low,
       if(isfinite(close), close, NULL) AS close,
       volume,
       if(isfinite(adj_close), adj_close, NULL) AS adj_close
FROM daily_history
