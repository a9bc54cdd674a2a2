-- One row per booked loan and numeric column.
SELECT *
FROM (
    SELECT loan_id, bad_loan::INT AS bad_loan, year(issue_d)::INT AS issue_year, COLUMNS(* EXCLUDE (
        loan_id, bad_loan, issue_d, created_at, grade, emp_length, home_ownership,
        verification_status, loan_status, purpose
    ))::DOUBLE
    FROM loan_applications
) UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (loan_id, bad_loan, issue_year))))
