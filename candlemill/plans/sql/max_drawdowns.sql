-- uses: priced
WITH peaks AS (
    SELECT ticker, date, x, max(x) OVER (PARTITION BY ticker ORDER BY date) AS peak
    FROM priced
    WHERE x > 0
), troughs AS (
    SELECT *, 1 - x / peak AS drawdown
    FROM peaks
    WHERE drawdown > 0
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY drawdown DESC, date) = 1
)
SELECT ticker, drawdown AS max_drawdown,
       max(other.date) FILTER (other.date < trough.date AND other.x = trough.peak) AS peak_date,
       trough.peak AS peak_price, trough.date AS trough_date, trough.x AS trough_price,
       min(other.date) FILTER (other.date > trough.date AND other.x >= trough.peak) AS recovery_date
FROM troughs AS trough JOIN peaks AS other USING (ticker)
GROUP BY ALL
