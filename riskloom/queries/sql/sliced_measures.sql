SELECT grouping(risk_tier, grade, home_ownership, term)::INT AS unfiltered,
    risk_tier, grade, home_ownership, term, count(*) AS loans,
    count(*) FILTER (bad_loan = 1) AS defaults, count(*) FILTER (credit_score >= 660) AS approved,
    defaults / greatest(loans, 1) AS default_rate, approved / greatest(loans, 1) AS approval_rate,
    avg(credit_score) AS avg_score, avg(predicted_proba) AS avg_proba
FROM $tiered_loans
GROUP BY CUBE (risk_tier, grade, home_ownership, term)
