SELECT loan_id, score_id, credit_score, predicted_proba, risk_tier,
    count(*) OVER (PARTITION BY loan_id) AS times_scored
FROM $tiered_scores
QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY scored_at DESC NULLS LAST, score_id DESC) = 1
