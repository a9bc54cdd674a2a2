WITH shares AS (
    SELECT feature, avg((x IS NULL)::INT) FILTER (bad_loan = 0) AS g,
        avg((x IS NULL)::INT) FILTER (bad_loan = 1) AS b
    FROM $loan_values GROUP BY feature HAVING count(DISTINCT x) > 1
), totals AS (
    SELECT feature, sum(iv_term) + if(g > 0 AND b > 0, (g - b) * ln(g / b), 0) AS iv
    FROM $optimal_monotone_bins JOIN shares USING (feature)
    GROUP BY feature, g, b
)
SELECT *, rank() OVER (ORDER BY iv DESC)::INT AS iv_rank,
    CASE WHEN iv < 0.02 THEN 'Not useful' WHEN iv <= 0.10 THEN 'Weak' WHEN iv <= 0.30 THEN 'Medium'
        WHEN iv <= 0.50 THEN 'Strong' ELSE 'Suspicious' END AS strength
FROM totals
