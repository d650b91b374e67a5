-- uses: finite_history
SELECT ticker,
       count(*) AS row_count,
       count(*) - count(DISTINCT date) AS repeated_dates,
       count(*) FILTER (close IS NULL OR close <= 0) AS bad_close,
       count(*) FILTER (open IS NULL OR high IS NULL OR low IS NULL) AS missing_price,
       count(*) FILTER (high < low OR open > high OR close > high OR open < low OR close < low)
           AS broken_range,
       count(*) FILTER (volume IS NULL OR volume < 0) AS bad_volume,
       count(*) FILTER (adj_close IS NULL OR adj_close <= 0) AS bad_adj_close,
       count(*) FILTER (latest_so_far > date) AS out_of_order
FROM (
    SELECT *, max(date) OVER (PARTITION BY ticker ORDER BY row_id) AS latest_so_far
    FROM finite_history
)
GROUP BY ticker
