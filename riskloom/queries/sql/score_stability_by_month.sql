WITH expected AS (
    SELECT risk_tier, count(*) / sum(count(*)) OVER () AS e FROM $tiered_loans GROUP BY risk_tier
), counts AS (
    SELECT strftime(scored_at, '%Y-%m') AS score_month, risk_tier, count(*) AS n, sum(credit_score) AS points
    FROM $tiered_scores WHERE scored_at IS NOT NULL GROUP BY ALL
), actual AS (
    SELECT *, n / sum(n) OVER (PARTITION BY score_month) AS a FROM counts
)
SELECT score_month, sum(n)::BIGINT AS scores, sum(points) / sum(n) AS avg_score,
    coalesce(sum((a - e) * ln(a / e)), 0) AS psi
FROM actual LEFT JOIN expected USING (risk_tier)
GROUP BY score_month
