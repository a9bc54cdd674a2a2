SELECT scored_at::DATE AS score_day, risk_tier, count(*) AS scores, avg(credit_score) AS avg_score,
    avg(predicted_proba::DOUBLE) AS avg_proba
FROM $tiered_scores
WHERE scored_at IS NOT NULL
GROUP BY ALL
