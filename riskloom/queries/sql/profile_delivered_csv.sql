WITH named AS (
    SELECT file_name, unnest(names) AS column_name, generate_subscripts(names, 1)::INT AS column_no,
        len(names)::INT AS column_count
    FROM (SELECT file_name, string_split(line_text, ',') AS names FROM loan_csv_lines WHERE line_no = 1)
), cells AS (
    FROM $delivered_fields
), counted AS (
    SELECT *,
        (SELECT count(DISTINCT line_no) FROM cells WHERE file_name = named.file_name) AS row_count,
        (
            SELECT count(*) FROM loan_csv_lines
            WHERE file_name = named.file_name AND line_no > 1 AND line_text <> ''
        ) AS lines,
        (
            SELECT count(field) FROM cells
            WHERE file_name = named.file_name AND column_name = named.column_name
        ) AS filled
    FROM named
)
SELECT * EXCLUDE (lines, filled), lines - row_count AS rejected_lines, row_count - filled AS missing,
    missing / nullif(row_count, 0) AS missing_share, (missing_share > 0.40) IS TRUE AS too_sparse
FROM counted
