SELECT row_number() OVER (
        ORDER BY loan_id NULLS FIRST, loan_status NULLS FIRST, loan_amnt NULLS FIRST, term NULLS FIRST
    )::INT AS row_no,
    loan_id, loan_status, loan_amnt, term,
    count(*) OVER () AS row_count,
    (SELECT count(*)::INT FROM (DESCRIBE raw_loans)) AS column_count,
    (SELECT string_agg(column_name, ',') FROM (DESCRIBE raw_loans)) AS column_names
FROM raw_loans
QUALIFY row_no <= 5
