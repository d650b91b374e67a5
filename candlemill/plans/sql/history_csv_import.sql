-- uses: csv_lines, history_csv_rejects
WITH cells AS (
    SELECT ticker, line_no, name, fields[list_position(header, name)] AS text,
           try_cast(regexp_extract(text, '^\s*([-+.0-9eE]+)\s*$', 1) AS DOUBLE) AS number,
           if(isfinite(number), number, NULL) AS value
    FROM (
        SELECT *, unnest(['date', 'open', 'high', 'low', 'close', 'volume', 'adj_close']) AS name
        FROM csv_lines ANTI JOIN history_csv_rejects USING (file_name)
    )
), bars AS (
    SELECT ticker, line_no,
           max(try_cast(text AS DATE))
               FILTER (name = 'date' AND regexp_full_match(text, '\d{4}-\d\d-\d\d')) AS date,
           max(value) FILTER (name = 'open') AS open,
           max(value) FILTER (name = 'high') AS high,
           max(value) FILTER (name = 'low') AS low,
           max(value) FILTER (name = 'close') AS close,
           max(try_cast(trunc(value) AS BIGINT)) FILTER (name = 'volume') AS volume,
           max(value) FILTER (name = 'adj_close') AS adj_close
    FROM cells
    GROUP BY ticker, line_no
)
SELECT * EXCLUDE (line_no)
FROM bars
WHERE date IS NOT NULL AND close > 0
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY line_no) = 1
