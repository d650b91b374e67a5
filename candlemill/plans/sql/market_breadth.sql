-- uses: prior_highs, moving_averages
WITH days AS (
    SELECT date,
           count(*) AS tickers,
           count(*) FILTER (close > previous) AS advancers,
           count(*) FILTER (close < previous) AS decliners,
           count(*) FILTER (close > ma25 AND ma25 > ma75) AS bullish,
           count(*) FILTER (close < ma25 AND ma25 < ma75) AS bearish,
           count(*) FILTER (close > ma200) AS above_ma200,
           count(*) FILTER (high > prior_high) AS new_highs
    FROM (
        SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS previous FROM prior_highs
    )
    JOIN moving_averages USING (ticker, date)
    GROUP BY date
)
SELECT *, (sum(advancers - decliners) OVER (ORDER BY date))::BIGINT AS advance_decline_line
FROM days
