WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, COLUMNS([
        'loan_amnt', 'funded_amnt', 'installment', 'annual_inc', 'dti', 'fico_range_low',
        'fico_range_high', 'open_acc', 'pub_rec', 'revol_bal', 'total_acc', 'bad_loan'
    ])::DOUBLE
    FROM $closed_loans
), cells AS (
    SELECT row_no, name, nullif(x, 'NaN') AS x
    FROM numbered UNPIVOT INCLUDE NULLS (x FOR name IN (COLUMNS(* EXCLUDE (row_no))))
)
SELECT a.name AS column_a, b.name AS column_b, count(a.x + b.x) AS pairs,
    nullif(corr(a.x, b.x), 'NaN') AS correlation
FROM cells AS a JOIN cells AS b USING (row_no)
GROUP BY ALL
