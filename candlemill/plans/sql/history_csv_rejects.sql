-- uses: csv_lines
SELECT file_name, left(file_name, -4) AS ticker,
       CASE WHEN header IS NULL THEN 'no_text'
            WHEN NOT list_contains(header, 'date') THEN 'no_date_column'
            WHEN NOT list_contains(header, 'close') THEN 'no_close_column'
            WHEN max(len(fields)) > len(header) THEN 'too_many_fields' END AS reason
FROM history_files LEFT JOIN csv_lines USING (file_name)
WHERE ends_with(file_name, '.csv')
GROUP BY file_name, header
HAVING reason IS NOT NULL
