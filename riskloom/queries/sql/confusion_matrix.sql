SELECT actual, count(*) FILTER (predicted_proba <= 0.5) AS predicted_fully_paid,
    count(*) FILTER (predicted_proba > 0.5) AS predicted_charged_off
FROM (VALUES (0, 'Fully Paid'), (1, 'Charged Off')) AS outcome(bad_loan, actual)
LEFT JOIN scored_loans USING (bad_loan)
GROUP BY actual
