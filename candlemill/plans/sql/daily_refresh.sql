-- uses: indicator_table_of_listed_bars
SELECT * FROM indicator_table_of_listed_bars
