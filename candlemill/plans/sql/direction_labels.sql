-- The rows, folds and outcomes of the direction model.
-- uses: priced
SELECT ticker, date,
       if(lead(date) OVER w < DATE '2025-01-01', 'train', 'test') AS fold,
       if(lead(x) OVER w > 0, lead(x) OVER w > x, NULL) AS went_up
FROM priced
WINDOW w AS (PARTITION BY ticker ORDER BY date)
QUALIFY x > 0
