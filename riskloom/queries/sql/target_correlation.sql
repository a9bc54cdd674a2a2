WITH numbers AS (
    SELECT COLUMNS(* EXCLUDE (
        loan_id, grade, emp_length, home_ownership, verification_status, loan_status, purpose, issue_d
    ))::DOUBLE
    FROM $feature_stage
)
SELECT feature, count(*) AS pairs, nullif(corr(x, bad_loan), 'NaN') AS correlation
FROM (UNPIVOT numbers ON COLUMNS(* EXCLUDE (bad_loan)) INTO NAME feature VALUE x)
GROUP BY feature
