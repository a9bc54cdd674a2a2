-- The scored loans that have a valid prediction, with the latest one as their rival probability.
SELECT *
FROM scored_loans JOIN (
    SELECT loan_id,
        first(predicted_proba ORDER BY predicted_at DESC NULLS LAST, predicted_proba DESC) AS rival
    FROM model_predictions WHERE predicted_proba BETWEEN 0 AND 1 GROUP BY loan_id
) USING (loan_id)
