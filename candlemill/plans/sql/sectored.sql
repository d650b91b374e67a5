-- Each series row with its ticker's sector.
-- uses: priced
SELECT priced.*, coalesce(sector, 'unknown') AS sector
FROM priced LEFT JOIN ticker_sectors USING (ticker)
