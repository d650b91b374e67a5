-- Each series row with its adjusted close on the basis of the ticker's newest download.
-- uses: series, split_adjusted_bars, judged_feed
WITH newest AS (
    FROM judged_feed
    WHERE isfinite(close) AND isfinite(adj_close) AND close >= 0.01 AND adj_close >= 0.01
    QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY ticker)
), quotes AS (
    SELECT ticker, date, first(adj_close / close ORDER BY seq) AS quoted FROM newest GROUP BY ALL
), links AS (
    SELECT ticker, date, quoted, quoted / factor AS link
    FROM quotes JOIN split_adjusted_bars USING (ticker, date)
), factors AS (
    SELECT own.ticker, own.date,
           CASE WHEN links.date = own.date THEN 'quoted'
                WHEN links.date IS NOT NULL THEN 'linked' ELSE 'kept' END AS factor_source,
           CASE factor_source WHEN 'quoted' THEN quoted
                WHEN 'linked' THEN own.factor * link ELSE own.factor END AS factor
    FROM split_adjusted_bars AS own
    ASOF LEFT JOIN links ON links.ticker = own.ticker AND own.date <= links.date
)
SELECT * REPLACE (printf('%.2f', close * factor)::DOUBLE AS adj_close)
FROM series JOIN factors USING (ticker, date)
