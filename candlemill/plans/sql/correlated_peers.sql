-- uses: sector_correlations
SELECT ticker,
       (row_number() OVER (PARTITION BY ticker ORDER BY round(correlation, 9) DESC, peer))::INT
           AS place,
       peer, sector, correlation
FROM sector_correlations
QUALIFY place <= 5
