-- uses: series
SELECT bar.ticker, bar.date,
       coalesce(later.adj_close / later.close, 1) AS factor,
       bar.open * factor AS open, bar.high * factor AS high,
       bar.low * factor AS low, bar.close * factor AS close, bar.volume
FROM series AS bar
ASOF LEFT JOIN (SELECT * FROM series WHERE adj_close > 0) AS later
    ON later.ticker = bar.ticker AND bar.date <= later.date
