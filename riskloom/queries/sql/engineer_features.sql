SELECT loan_id, bad_loan, term, int_rate, dti, payment_to_income, delinq_flag, fico_midpoint,
    loan_to_income, emp_length_numeric, annual_inc_log
FROM $feature_stage
