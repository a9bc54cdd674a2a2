-- The enclosing statement's labelled loans with their gaps filled; a too sparse column is all null.
WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, * FROM labelled
), numbers AS (
    SELECT row_no, name, nullif(x, 'NaN') AS x
    FROM numbered UNPIVOT INCLUDE NULLS (x FOR name IN (
        loan_amnt, funded_amnt, installment, annual_inc, dti, delinq_2yrs, fico_range_low,
        fico_range_high, open_acc, pub_rec, revol_bal, revol_util, total_acc, out_prncp,
        total_pymnt, last_pymnt_amnt
    ))
), texts AS (
    SELECT row_no, name, text, count(text) OVER (PARTITION BY name, text) AS copies
    FROM numbered UNPIVOT INCLUDE NULLS (text FOR name IN (
        term, int_rate, grade, emp_length, home_ownership, verification_status, loan_status
    ))
), cells AS (
    SELECT row_no, name, coalesce(x, median(x) OVER own) AS x
    FROM numbers WINDOW own AS (PARTITION BY name)
    QUALIFY 5 * count(x) OVER own >= 3 * count(*) OVER own
    UNION ALL BY NAME
    SELECT row_no, name, coalesce(text, first(text) OVER (own ORDER BY copies DESC, text)) AS text
    FROM texts WINDOW own AS (PARTITION BY name)
    QUALIFY 5 * count(texts.text) OVER own >= 3 * count(*) OVER own
)
SELECT loan_id,
    max(x) FILTER (name = 'loan_amnt') AS loan_amnt,
    max(x) FILTER (name = 'funded_amnt') AS funded_amnt,
    max(text) FILTER (name = 'term') AS term,
    max(text) FILTER (name = 'int_rate') AS int_rate,
    max(x) FILTER (name = 'installment') AS installment,
    max(text) FILTER (name = 'grade') AS grade,
    max(text) FILTER (name = 'emp_length') AS emp_length,
    max(text) FILTER (name = 'home_ownership') AS home_ownership,
    max(x) FILTER (name = 'annual_inc') AS annual_inc,
    max(text) FILTER (name = 'verification_status') AS verification_status,
    max(text) FILTER (name = 'loan_status') AS loan_status,
    max(x) FILTER (name = 'dti') AS dti,
    max(x) FILTER (name = 'delinq_2yrs') AS delinq_2yrs,
    max(x) FILTER (name = 'fico_range_low') AS fico_range_low,
    max(x) FILTER (name = 'fico_range_high') AS fico_range_high,
    max(x) FILTER (name = 'open_acc') AS open_acc,
    max(x) FILTER (name = 'pub_rec') AS pub_rec,
    max(x) FILTER (name = 'revol_bal') AS revol_bal,
    max(x) FILTER (name = 'revol_util') AS revol_util,
    max(x) FILTER (name = 'total_acc') AS total_acc,
    max(x) FILTER (name = 'out_prncp') AS out_prncp,
    max(x) FILTER (name = 'total_pymnt') AS total_pymnt,
    max(x) FILTER (name = 'last_pymnt_amnt') AS last_pymnt_amnt,
    bad_loan, purpose, issue_d
FROM numbered JOIN cells USING (row_no)
GROUP BY row_no, loan_id, bad_loan, purpose, issue_d
