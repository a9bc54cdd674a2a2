WITH numbers AS (
    SELECT loan_amnt, annual_inc, dti, revol_util, fico_range_low::DOUBLE AS fico_range_low,
        installment, revol_bal,
        CASE WHEN regexp_full_match(replace(int_rate, '%', ''), ' *[+-]?[0-9]+(\.[0-9]+)? *')
            THEN replace(int_rate, '%', '')::DOUBLE END AS int_rate
    FROM $closed_loans
), observed AS (
    SELECT *, 40 AS bins FROM (UNPIVOT numbers ON COLUMNS(*) INTO NAME feature VALUE x)
)
SELECT * FROM $histogram
