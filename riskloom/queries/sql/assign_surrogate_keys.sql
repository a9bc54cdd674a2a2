SELECT file_name, line_no, row_number() OVER (ORDER BY file_name, line_no) AS serial_id
FROM loan_csv_lines
WHERE line_no > 1 AND line_text <> ''
