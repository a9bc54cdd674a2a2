SELECT addr_state, count(*) AS loans, sum(bad_loan)::BIGINT AS defaults, avg(bad_loan) AS default_rate,
    median(if(isnan(loan_amnt), NULL, loan_amnt)) AS median_loan_amnt,
    median(if(isnan(annual_inc), NULL, annual_inc)) AS median_annual_inc,
    quantile_cont(if(isnan(dti), NULL, dti), 0.99) AS p99_dti
FROM $closed_loans
GROUP BY addr_state
