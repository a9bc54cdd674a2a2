SELECT home_ownership, count(*) AS loans, sum(bad_loan)::BIGINT AS defaults,
    round_even(avg(credit_score), 0) AS avg_score,
    round_even(defaults / loans * 100 * 100, 0) / 100 AS default_rate_pct,
    round_even(loans / (SELECT count(home_ownership) FROM scored_loans) * 100 * 10, 0) / 10 AS share_pct,
    rank() OVER (ORDER BY count(*) DESC)::INT AS sort_rank
FROM scored_loans
WHERE home_ownership IS NOT NULL
GROUP BY home_ownership
