-- uses: series, average_true_range
WITH RECURSIVE candidates AS MATERIALIZED (
    SELECT ticker, date, close, atr14, row_number() OVER (PARTITION BY ticker ORDER BY date) AS n,
           round_even((close - 2 * atr14) * 100, 0) / 100 + 0 AS candidate
    FROM series JOIN average_true_range USING (ticker, date)
    WHERE atr14 IS NOT NULL
), trail (ticker, n, stop_price, stopped, leg_no) AS (
    SELECT ticker, n, candidate, false, 1::BIGINT FROM candidates WHERE n = 1
    UNION ALL
    SELECT next.ticker, next.n,
           if(close <= stop_price, candidate, greatest(candidate, stop_price)),
           close <= stop_price,
           leg_no + (close <= stop_price)::INT
    FROM trail JOIN candidates AS next ON next.ticker = trail.ticker AND next.n = trail.n + 1
)
SELECT ticker, date, close, atr14, stop_price, stopped, leg_no
FROM candidates JOIN trail USING (ticker, n)
