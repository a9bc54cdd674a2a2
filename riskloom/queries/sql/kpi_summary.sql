SELECT count(*) AS loans, count(*) FILTER (bad_loan = 1) AS defaults,
    round_even(sum(bad_loan) / loans * 100 * 100, 0) / 100 AS default_rate_pct,
    round_even(sum(credit_score) / loans * 10, 0) / 10 AS avg_score,
    median(credit_score) AS median_score,
    round_even(sum((credit_score >= 660)::INT) / loans * 100 * 10, 0) / 10 AS approval_rate_pct,
    round_even(avg(if(isnan(loan_amnt), NULL, loan_amnt)), 0) AS avg_loan_amnt,
    round_even(avg(if(isnan(int_rate), NULL, int_rate)) * 100, 0) / 100 AS avg_int_rate
FROM scored_loans
