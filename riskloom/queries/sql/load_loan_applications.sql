WITH parsed AS (
    SELECT * REPLACE (
        nullif(regexp_extract(term, '[0-9]+'), '') AS term,
        CASE WHEN regexp_full_match(replace(int_rate, '%', ''), ' *[+-]?[0-9]+(\.[0-9]+)? *')
            THEN replace(int_rate, '%', '') END AS int_rate,
        CASE WHEN regexp_full_match(issue_d, '[A-Za-z]{3}-[0-9]{4}')
            THEN try_strptime(issue_d, '%b-%Y')::DATE END AS issue_d
    )
    FROM $closed_loans
    WHERE (length(grade) > 2 OR length(emp_length) > 20 OR length(home_ownership) > 20
        OR length(verification_status) > 30) IS NOT TRUE
), typed AS (
    SELECT
        loan_id,
        try_cast(loan_amnt::VARCHAR AS DECIMAL(12, 2)) AS loan_amnt,
        try_cast(funded_amnt::VARCHAR AS DECIMAL(12, 2)) AS funded_amnt,
        try_cast(term::VARCHAR AS INT) AS term,
        try_cast(int_rate::VARCHAR AS DECIMAL(6, 2)) AS int_rate,
        try_cast(installment::VARCHAR AS DECIMAL(10, 2)) AS installment,
        grade,
        emp_length,
        home_ownership,
        try_cast(annual_inc::VARCHAR AS DECIMAL(14, 2)) AS annual_inc,
        verification_status,
        loan_status,
        try_cast(dti::VARCHAR AS DECIMAL(8, 2)) AS dti,
        delinq_2yrs,
        fico_range_low,
        fico_range_high,
        open_acc,
        pub_rec,
        try_cast(revol_bal::VARCHAR AS DECIMAL(14, 2)) AS revol_bal,
        try_cast(revol_util::VARCHAR AS DECIMAL(6, 2)) AS revol_util,
        total_acc,
        try_cast(out_prncp::VARCHAR AS DECIMAL(14, 2)) AS out_prncp,
        try_cast(total_pymnt::VARCHAR AS DECIMAL(14, 2)) AS total_pymnt,
        try_cast(last_pymnt_amnt::VARCHAR AS DECIMAL(14, 2)) AS last_pymnt_amnt,
        bad_loan::SMALLINT AS bad_loan,
        purpose,
        issue_d,
        len([x FOR x IN [
            loan_amnt, funded_amnt, int_rate::DOUBLE, installment, annual_inc, dti, revol_bal,
            revol_util, out_prncp, total_pymnt, last_pymnt_amnt, term::DOUBLE
        ] IF NOT isnan(x)]) AS numbers_given
    FROM parsed
), versions AS (
    -- A number that overflows its type has become null, so fewer are left than were given.
    SELECT DISTINCT * EXCLUDE (numbers_given) FROM typed
    WHERE numbers_given = list_count([
        loan_amnt, funded_amnt, int_rate, installment, annual_inc, dti, revol_bal, revol_util,
        out_prncp, total_pymnt, last_pymnt_amnt, term
    ])
)
SELECT * FROM versions QUALIFY count(*) OVER (PARTITION BY loan_id) = 1
