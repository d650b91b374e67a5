-- uses: priced, window_totals
SELECT ticker, date, x AS basis_price,
       max(mean) FILTER (width = 5) AS ma5,
       max(mean) FILTER (width = 25) AS ma25,
       max(mean) FILTER (width = 75) AS ma75,
       max(mean) FILTER (width = 200) AS ma200
FROM priced JOIN window_totals USING (ticker, date)
GROUP BY ticker, date, x
