SELECT home_ownership, emp_length,
    CASE WHEN annual_inc < 25000 THEN '< 25k' WHEN annual_inc < 50000 THEN '25k - 50k'
        WHEN annual_inc < 75000 THEN '50k - 75k' WHEN annual_inc < 100000 THEN '75k - 100k'
        WHEN NOT isnan(annual_inc) THEN '100k+' END AS income_band,
    count(*) AS loans, sum(bad_loan)::BIGINT AS defaults, avg(bad_loan) AS default_rate,
    avg((credit_score >= 660)::INT) AS approval_rate, avg(credit_score) AS avg_score
FROM scored_loans
GROUP BY ALL
