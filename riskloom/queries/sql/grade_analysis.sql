SELECT grade, count(*) AS loans, sum(bad_loan)::BIGINT AS defaults,
    round_even(avg(credit_score), 0) AS avg_score, avg(if(isnan(int_rate), NULL, int_rate)) AS avg_int_rate,
    avg(if(isnan(loan_amnt), NULL, loan_amnt)) AS avg_loan_amnt,
    round_even(defaults / loans * 100 * 100, 0) / 100 AS default_rate_pct
FROM scored_loans
WHERE grade IS NOT NULL
GROUP BY grade
