-- uses: sectored
WITH weeks AS (
    SELECT date_trunc('week', date)::DATE AS week_start, sector,
           count(DISTINCT ticker) AS tickers,
           avg(r) AS mean_return,
           coalesce(sum(close * volume) FILTER (volume > 0), 0) AS turnover
    FROM sectored
    GROUP BY week_start, sector
), shares AS (
    SELECT *, turnover / nullif(sum(turnover) OVER (PARTITION BY week_start), 0) AS turnover_share
    FROM weeks
)
SELECT now.*, earlier.turnover_share AS previous_share,
       if(now.mean_return IS NULL, NULL,
          rank() OVER (PARTITION BY now.week_start ORDER BY now.mean_return DESC NULLS LAST))::INT
           AS place
FROM shares AS now
LEFT JOIN shares AS earlier
    ON earlier.sector = now.sector AND earlier.week_start = now.week_start - 7
