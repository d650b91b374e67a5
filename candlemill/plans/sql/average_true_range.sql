-- uses: smoothed
SELECT ticker, date, true_range, round_even(atr * 100, 0) / 100 + 0 AS atr14 FROM smoothed
