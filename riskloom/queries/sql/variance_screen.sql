WITH candidates AS (
    SELECT unnest([
        'fico_midpoint', 'dti', 'revol_util', 'int_rate', 'loan_to_income', 'payment_to_income',
        'annual_inc_log', 'emp_length_numeric', 'loan_amnt', 'funded_amnt', 'installment',
        'open_acc', 'pub_rec', 'revol_bal', 'total_acc', 'out_prncp', 'total_pymnt',
        'last_pymnt_amnt', 'delinq_flag', 'term'
    ]) AS feature
)
SELECT feature,
    CASE WHEN feature NOT IN (SELECT column_name FROM (DESCRIBE loan_applications)) THEN 'absent'
        WHEN count(DISTINCT x) < 2 THEN 'constant' ELSE 'usable' END AS verdict,
    count(x) AS non_null, min(x) AS min_value, max(x) AS max_value
FROM candidates LEFT JOIN $loan_values USING (feature)
GROUP BY feature
