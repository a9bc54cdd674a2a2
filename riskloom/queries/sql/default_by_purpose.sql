SELECT purpose, count(*) AS total_loans, sum(bad_loan)::BIGINT AS defaults,
    ((20000 * defaults + total_loans) // (2 * total_loans) * 0.01)::DECIMAL(5, 2) AS default_rate_pct,
    rank() OVER (ORDER BY count(*) DESC)::INT AS sort_rank
FROM loan_applications
GROUP BY purpose
