-- uses: latest_summary_of_listed_bars
SELECT *, row_number() OVER (ORDER BY ticker, date) AS row_no FROM latest_summary_of_listed_bars
