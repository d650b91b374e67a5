-- The rows, folds, baselines and outcomes of the range model.
-- uses: series
SELECT ticker, date,
       if(lead(date) OVER w < DATE '2025-01-01', 'train', 'test') AS fold,
       avg(width) OVER (w ROWS 13 PRECEDING) AS baseline,
       lead(width) OVER w AS next_range
FROM (SELECT *, if(high >= low AND low > 0, (high - low) / close, NULL) AS width FROM series)
WINDOW w AS (PARTITION BY ticker ORDER BY date)
QUALIFY baseline IS NOT NULL
