WITH observed AS (
    SELECT 'All' AS feature, credit_score::DOUBLE AS x, 60 AS bins FROM scored_loans
    UNION ALL
    SELECT if(bad_loan = 1, 'Charged Off', 'Fully Paid'), credit_score, 50 FROM scored_loans
)
SELECT feature AS population, * EXCLUDE (feature),
    loans / (sum(loans) OVER (PARTITION BY feature) * (hi - lo)) AS density
FROM $histogram
