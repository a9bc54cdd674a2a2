WITH moves AS (
    SELECT list(risk_tier ORDER BY scored_at NULLS FIRST, score_id) AS names,
        list(credit_score ORDER BY scored_at NULLS FIRST, score_id) AS scores
    FROM $tiered_scores GROUP BY loan_id HAVING count(*) > 1
)
SELECT names[1] AS from_tier, names[-1] AS to_tier, count(*) AS loans,
    count(*) / sum(count(*)) OVER (PARTITION BY names[1]) AS share,
    avg(scores[-1] - scores[1]) AS avg_score_change
FROM moves
GROUP BY 1, 2
