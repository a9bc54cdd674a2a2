SELECT low || '-' || (low + 19) AS score_range, count(*) AS loans, sum(bad_loan)::BIGINT AS defaults,
    round_even(defaults / loans * 100 * 100, 0) / 100 AS default_rate_pct
FROM range(300, 900, 20) AS bins(low) JOIN scored_loans ON credit_score BETWEEN low AND low + 19
GROUP BY low
