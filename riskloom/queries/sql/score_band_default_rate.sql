SELECT score_band, count(*) AS loans, sum(bad_loan)::BIGINT AS defaults, avg(bad_loan) AS default_rate,
    avg(predicted_proba) AS avg_proba
FROM $tiered_loans
GROUP BY score_band
