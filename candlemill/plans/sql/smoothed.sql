-- All six exponential recurrences, row by row. An age counts rows since the last value.
-- uses: priced
WITH RECURSIVE moves AS (
    SELECT ticker, date, n, x,
           if(x < previous_x, 0, x - previous_x) AS gain,
           if(x > previous_x, 0, previous_x - x) AS loss,
           greatest(high - low, abs(high - previous_x), abs(low - previous_x)) AS true_range
    FROM priced
), ages AS (
    SELECT *,
           n - max(n) FILTER (x IS NOT NULL) OVER w AS x_age,
           n - max(n) FILTER (gain IS NOT NULL) OVER w AS gain_age,
           n - max(n) FILTER (true_range IS NOT NULL) OVER w AS range_age
    FROM moves
    WINDOW w AS (PARTITION BY ticker ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), inputs AS MATERIALIZED (
    SELECT *, 2 / 13 AS a12, 2 / 27 AS a26, 2 / 10 AS a9, 1 / 14 AS a14,
           pow(1 - a12, x_age) AS k12, pow(1 - a26, x_age) AS k26,
           pow(1 - a14, gain_age) AS k_gain, pow(1 - a14, range_age) AS k_range
    FROM ages
), state (ticker, n, ema12, ema26, signal, avg_gain, avg_loss, atr) AS (
    SELECT ticker, n, x, x, x - x, gain, loss, true_range FROM inputs WHERE n = 1
    UNION ALL
    SELECT inputs.ticker, inputs.n,
           coalesce((k12 * ema12 + a12 * x) / (k12 + a12), x, ema12) AS fast,
           coalesce((k26 * ema26 + a26 * x) / (k26 + a26), x, ema26) AS slow,
           coalesce(((1 - a9) * signal + a9 * (fast - slow)) / (1 - a9 + a9), fast - slow),
           coalesce((k_gain * avg_gain + a14 * gain) / (k_gain + a14), gain, avg_gain),
           coalesce((k_gain * avg_loss + a14 * loss) / (k_gain + a14), loss, avg_loss),
           coalesce((k_range * atr + a14 * true_range) / (k_range + a14), true_range, atr)
    FROM state JOIN inputs ON inputs.ticker = state.ticker AND inputs.n = state.n + 1
)
SELECT ticker, date, true_range, ema12, ema26, signal,
       if(count(gain) OVER w >= 14, avg_gain, NULL) AS avg_gain,
       if(count(loss) OVER w >= 14, avg_loss, NULL) AS avg_loss,
       if(count(true_range) OVER w >= 14, atr, NULL) AS atr
FROM inputs JOIN state USING (ticker, n)
WINDOW w AS (PARTITION BY ticker ORDER BY n)
