-- uses: priced, bollinger_bands
SELECT ticker,
       count(x) AS rows_judged,
       count(*) FILTER (side = 'above') AS rows_above,
       count(*) FILTER (side = 'below') AS rows_below,
       count(*) FILTER (side = 'inside') / count(x) AS inside_share,
       last(side ORDER BY date) AS last_side
FROM (
    SELECT *, CASE WHEN x IS NULL THEN NULL WHEN x > bb_upper THEN 'above'
                   WHEN x < bb_lower THEN 'below' ELSE 'inside' END AS side
    FROM priced JOIN bollinger_bands USING (ticker, date)
)
GROUP BY ticker
