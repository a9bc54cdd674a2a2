SELECT loan_id, loan_amnt, int_rate, grade, bad_loan::INT AS bad_loan,
    coalesce(times_scored, 0) AS times_scored, score_id, credit_score, predicted_proba, risk_tier
FROM loan_applications LEFT JOIN $stream_latest_scores USING (loan_id)
