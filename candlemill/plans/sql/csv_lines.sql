-- The fields of each non-empty line of each CSV file, beside the fields of its header.
WITH texts AS (
    SELECT file_name, left(file_name, -4) AS ticker,
           regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n') AS lines
    FROM history_files
    WHERE ends_with(file_name, '.csv')
), parsed AS (
    SELECT file_name, ticker, line_no,
           [regexp_replace(field, '^"(.*)"$', '\1')
            FOR field IN regexp_extract_all(',' || line, ',(("([^"]|"")*"?)?[^,]*)', 1)] AS fields
    FROM (SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM texts)
    WHERE line <> ''
)
SELECT *, first_value(fields) OVER (PARTITION BY ticker ORDER BY line_no) AS header FROM parsed
