-- One row per readable delivered record and column of its file's header.
WITH split AS (
    SELECT file_name, line_no,
        list_transform(
            regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda field: CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
        ) AS fields
    FROM loan_csv_lines
    WHERE line_text <> '' AND regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+')
), cells AS (
    SELECT record.file_name, record.line_no,
        unnest(header.fields) AS column_name, unnest(record.fields) AS field
    FROM split AS record
    JOIN split AS header ON header.file_name = record.file_name AND header.line_no = 1
    WHERE record.line_no > 1 AND len(record.fields) <= len(header.fields)
)
SELECT file_name, line_no, column_name,
    CASE WHEN field NOT IN (
        '', 'n/a', 'N/A', 'NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan',
        '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
    ) THEN field END AS field
FROM cells
