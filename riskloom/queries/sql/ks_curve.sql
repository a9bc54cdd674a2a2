WITH shares AS (
    SELECT point_no::INT AS point_no, point_no / 199 AS threshold,
        (SELECT avg((predicted_proba <= point_no / 199)::INT) FROM scored_loans WHERE bad_loan = 0) AS good_cdf,
        (SELECT avg((predicted_proba <= point_no / 199)::INT) FROM scored_loans WHERE bad_loan = 1) AS bad_cdf
    FROM range(200) AS grid(point_no)
)
SELECT *, abs(good_cdf - bad_cdf) AS gap,
    gap IS NOT NULL AND row_number() OVER (ORDER BY round(gap, 13) DESC, point_no) = 1 AS is_ks
FROM shares
