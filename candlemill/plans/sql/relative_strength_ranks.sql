-- uses: sectored
WITH returns AS (
    SELECT ticker, date, sector, x / earlier - 1 AS return75
    FROM (SELECT *, lag(x, 75) OVER (PARTITION BY ticker ORDER BY date) AS earlier FROM sectored)
    WHERE x > 0 AND earlier > 0
)
SELECT *,
       rank() OVER (PARTITION BY date ORDER BY return75 DESC) AS market_place,
       rank() OVER (PARTITION BY date, sector ORDER BY return75 DESC) AS sector_place,
       (rank() OVER (PARTITION BY date ORDER BY return75) - 1) / count(*) OVER (PARTITION BY date)
           AS share_beaten
FROM returns
