SELECT ticker,
       min(line_no) AS first_line_no,
       count(*) AS times_listed,
       row_number() OVER (ORDER BY min(line_no)) AS list_no
FROM (
    SELECT line_no, regexp_extract(split_part(line_text, '#', 1), '[^\t-\r\x{85}\p{Z}]+') AS ticker
    FROM watchlist_lines
)
WHERE ticker <> ''
GROUP BY ticker
