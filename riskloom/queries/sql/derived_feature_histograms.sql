WITH numbers AS (
    SELECT COLUMNS(* EXCLUDE (loan_id, bad_loan, term, dti))::DOUBLE FROM $engineer_features
), observed AS (
    SELECT *, 40 AS bins FROM (UNPIVOT numbers ON COLUMNS(*) INTO NAME feature VALUE x)
)
SELECT * FROM $histogram
