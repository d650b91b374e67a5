-- uses: window_totals
SELECT ticker, date,
       root / prices / 1000000 AS std20,
       round_even((total::DOUBLE + 2 * root) / (prices * 10000), 0) / 100 + 0 AS bb_upper,
       mean AS bb_mid,
       round_even((total::DOUBLE - 2 * root) / (prices * 10000), 0) / 100 + 0 AS bb_lower
FROM (SELECT *, sqrt((prices * squares - total * total)::DOUBLE) AS root FROM window_totals)
WHERE width = 20
