SELECT risk_tier, tier_no, count(loan_id) AS loans, count(*) FILTER (bad_loan = 0) AS goods,
    count(*) FILTER (bad_loan = 1) AS defaults,
    if(loans = 0, 0, loans / (SELECT count(*) FROM scored_loans) * 100) AS share_pct,
    round_even(sum(bad_loan) / loans * 100 * 100, 0) / 100 AS default_rate_pct,
    round_even(avg(credit_score), 0)::INT AS avg_score
FROM $tiers LEFT JOIN scored_loans ON credit_score BETWEEN low AND high
GROUP BY risk_tier, tier_no
