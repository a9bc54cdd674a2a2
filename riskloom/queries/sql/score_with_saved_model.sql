WITH encoded AS (SELECT loan_id AS row_no, * FROM $binned_values)
SELECT loan_id, predicted_proba, (predicted_proba > 0.5)::INT AS predicted_class, raw_score,
    credit_score, risk_tier
FROM $saved_scorecard_scores
