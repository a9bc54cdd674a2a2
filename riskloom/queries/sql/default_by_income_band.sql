SELECT CASE WHEN annual_inc < 25000 THEN '< 25k' ELSE coalesce(band, '100k+') END AS income_band,
    count(*) AS total_loans, sum(bad_loan)::BIGINT AS defaults,
    ((20000 * defaults + total_loans) // (2 * total_loans) * 0.01)::DECIMAL(5, 2) AS default_rate_pct,
    row_number() OVER (ORDER BY min(annual_inc) NULLS LAST)::INT AS sort_rank
FROM loan_applications
LEFT JOIN (
    VALUES ('25k - 50k', 25000, 49999), ('50k - 75k', 50000, 74999), ('75k - 100k', 75000, 99999)
) AS bands(band, low, high) ON annual_inc BETWEEN low AND high
GROUP BY 1
