WITH named AS (
    SELECT column_name, count(*) AS files
    FROM (
        SELECT unnest(string_split(line_text, ',')) AS column_name
        FROM loan_csv_lines WHERE line_no = 1
    )
    GROUP BY ALL
), counted AS (
    SELECT column_name, files, count(field) AS non_null,
        count(*) FILTER (regexp_full_match(field, ' *[+-]?[0-9]+(\.[0-9]+)? *')) AS numbers,
        count(*) FILTER (regexp_full_match(field, ' *[+-]?[0-9]+ *')) AS whole_numbers
    FROM named LEFT JOIN $delivered_fields USING (column_name)
    GROUP BY ALL
)
SELECT *,
    CASE WHEN non_null = 0 THEN 'double' WHEN whole_numbers = non_null THEN 'bigint'
        WHEN numbers = non_null THEN 'double' ELSE 'string' END AS inferred_type
FROM counted
