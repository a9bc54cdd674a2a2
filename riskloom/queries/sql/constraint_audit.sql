WITH widths(column_name, width) AS (
    VALUES ('grade', 2), ('emp_length', 20), ('home_ownership', 20), ('loan_status', 20),
        ('verification_status', 30)
), limits(column_name, bound) AS (
    VALUES ('revol_util', 1e4), ('dti', 1e6), ('installment', 1e8), ('loan_amnt', 1e10),
        ('funded_amnt', 1e10), ('annual_inc', 1e12), ('revol_bal', 1e12), ('out_prncp', 1e12),
        ('total_pymnt', 1e12), ('last_pymnt_amnt', 1e12)
), cells AS (
    UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM raw_loans) ON COLUMNS(*) INTO NAME column_name VALUE cell
)
SELECT 'raw_loans' AS table_name, column_name, 'width' AS rule,
    count(*) FILTER (length(cell) > width) AS violations
FROM widths LEFT JOIN cells USING (column_name) GROUP BY column_name
UNION ALL
SELECT 'raw_loans', column_name, 'range',
    count(*) FILTER (round(abs(nullif(try_cast(cell AS DOUBLE), 'NaN')), 2) >= bound)
FROM limits LEFT JOIN cells USING (column_name) GROUP BY column_name
UNION ALL
SELECT 'raw_loans', 'loan_id', 'not_null', count(*) FROM raw_loans WHERE loan_id IS NULL
UNION ALL
SELECT 'raw_loans', 'loan_id', 'unique', count(*) FROM raw_loans
WHERE loan_id IN (SELECT loan_id FROM raw_loans GROUP BY loan_id HAVING count(*) > 1)
UNION ALL
SELECT 'model_predictions', 'loan_id', 'not_null', count(*) FROM model_predictions
WHERE loan_id IS NULL
UNION ALL
SELECT 'model_predictions', 'loan_id', 'foreign_key', count(loan_id)
FROM model_predictions ANTI JOIN loan_applications USING (loan_id)
UNION ALL
SELECT 'model_predictions', 'predicted_proba', 'not_null', count(*) FROM model_predictions
WHERE predicted_proba IS NULL OR isnan(predicted_proba)
UNION ALL
SELECT 'model_predictions', 'predicted_proba', 'range', count(*) FROM model_predictions
WHERE NOT isnan(predicted_proba) AND predicted_proba NOT BETWEEN 0 AND 1
