SELECT strftime(issue_d, '%Y-%m') AS issue_month, count(*) AS total_loans, sum(bad_loan)::BIGINT AS defaults,
    ((20000 * defaults + total_loans) // (2 * total_loans) * 0.01)::DECIMAL(5, 2) AS default_rate_pct
FROM loan_applications
WHERE issue_d IS NOT NULL
GROUP BY 1
