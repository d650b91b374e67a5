-- The stop and the target of every row with a positive average true range.
-- uses: priced, average_true_range
SELECT ticker, date, n, sessions_back, close, atr14,
       round_even((close - 2 * atr14) * 100, 0) / 100 + 0 AS stop_price,
       round_even((close + 3 * atr14) * 100, 0) / 100 AS target_price
FROM priced JOIN average_true_range USING (ticker, date)
WHERE atr14 > 0
