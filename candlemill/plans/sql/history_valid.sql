-- uses: series
SELECT *, (row_number() OVER (PARTITION BY ticker ORDER BY date))::INT AS session_no FROM series
