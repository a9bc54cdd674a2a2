SELECT risk_tier, n AS tier_count,
    (((20000 * n + total) // (2 * total))::INT * 0.01)::DECIMAL(5, 2) AS pct_of_total,
    row_number() OVER (ORDER BY lowest DESC)::INT AS sort_rank
FROM (
    SELECT risk_tier, count(*) AS n, sum(count(*)) OVER () AS total, min(credit_score) AS lowest
    FROM $tiered_scores GROUP BY risk_tier
)
