-- uses: indicator_table, daily_refresh
WITH states AS (
    SELECT ticker, date, week52_high_confidence,
           (COLUMNS('^(ma\d+|rsi14|macd.*|bb_.*|atr14|week52_high)$') + 0)::VARCHAR
    FROM (FROM indicator_table UNION ALL FROM daily_refresh)
), differing AS (
    SELECT ticker, date, name
    FROM states UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (ticker, date))))
    GROUP BY ticker, date, name
    HAVING count(DISTINCT coalesce(value, 'null')) > 1
)
SELECT ticker, date, 'recomputed' AS change_kind, list(name ORDER BY name) AS changed_columns
FROM differing
GROUP BY ticker, date
UNION ALL
SELECT ticker, date, 'added', [] FROM daily_refresh ANTI JOIN indicator_table USING (ticker, date)
