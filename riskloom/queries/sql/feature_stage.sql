-- The cleaned loans with their parsed, capped and derived columns.
SELECT * REPLACE (
        nullif(regexp_extract(term, '[0-9]+'), '')::DOUBLE AS term,
        CASE WHEN regexp_full_match(replace(int_rate, '%', ''), ' *[+-]?[0-9]+(\.[0-9]+)? *')
            THEN replace(int_rate, '%', '')::DOUBLE END AS int_rate,
        least(dti, quantile_cont(dti, 0.99) OVER ()) AS dti
    ),
    if(annual_inc = 0, 0 * installment, installment / (annual_inc / 12)) AS payment_to_income,
    (delinq_2yrs > 0)::INT AS delinq_flag,
    (fico_range_low + fico_range_high) / 2 AS fico_midpoint,
    if(annual_inc = 0, 0 * loan_amnt, loan_amnt / annual_inc) AS loan_to_income,
    CASE WHEN trim(emp_length) LIKE '< 1%' OR trim(emp_length) LIKE '<1%' THEN 0
        WHEN trim(emp_length) LIKE '10%' THEN 10
        WHEN emp_length IS NOT NULL
            THEN coalesce(try_cast(regexp_extract(emp_length, '[0-9]+') AS INT), 0)
    END AS emp_length_numeric,
    CASE WHEN annual_inc > -1 THEN ln(1 + annual_inc) END AS annual_inc_log
FROM $clean_loans
