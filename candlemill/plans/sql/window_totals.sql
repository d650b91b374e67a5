-- Exact sums of the price, in millionths, over each width of trailing window.
-- uses: priced
WITH running AS (
    SELECT ticker, date, n,
           count(micros) OVER w AS prices,
           coalesce(sum(micros) OVER w, 0) AS total,
           coalesce(sum(micros * micros) OVER w, 0) AS squares
    FROM (SELECT *, (x::VARCHAR::DECIMAL(24, 6) * 1000000)::HUGEINT AS micros FROM priced)
    WINDOW w AS (PARTITION BY ticker ORDER BY date)
), totals AS (
    SELECT now.ticker, now.date, width,
           nullif(now.prices - coalesce(earlier.prices, 0), 0) AS prices,
           now.total - coalesce(earlier.total, 0) AS total,
           now.squares - coalesce(earlier.squares, 0) AS squares
    FROM (SELECT *, unnest([5, 20, 25, 75, 200]) AS width FROM running) AS now
    LEFT JOIN running AS earlier ON earlier.ticker = now.ticker AND earlier.n = now.n - width
)
SELECT *, round_even(total::DOUBLE / (prices * 10000), 0) / 100 + 0 AS mean FROM totals
