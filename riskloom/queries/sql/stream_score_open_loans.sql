WITH encoded AS $binned_open_loans
SELECT loan_id, predicted_proba, credit_score, risk_tier FROM $saved_scorecard_scores
