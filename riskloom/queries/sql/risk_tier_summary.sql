SELECT risk_tier, tier_no, count(*) AS loans, sum(bad_loan)::BIGINT AS defaults,
    round_even(avg(credit_score), 0) AS avg_score, min(credit_score) AS min_score,
    max(credit_score) AS max_score, avg(if(isnan(loan_amnt), NULL, loan_amnt)) AS avg_loan_amnt,
    round_even(defaults / loans * 100 * 100, 0) / 100 AS default_rate_pct,
    round_even(loans / (SELECT count(*) FROM scored_loans) * 100 * 10, 0) / 10 AS share_pct
FROM $tiered_loans
GROUP BY risk_tier, tier_no
