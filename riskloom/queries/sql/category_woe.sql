WITH counts AS (
    SELECT feature, category, count(*) FILTER (bad_loan = 0) AS goods, count(*) FILTER (bad_loan = 1) AS bads
    FROM loan_applications UNPIVOT INCLUDE NULLS (
        category FOR feature IN (grade, emp_length, home_ownership, verification_status, purpose)
    )
    GROUP BY ALL
), evidence AS (
    SELECT *, goods / sum(goods) OVER own AS g, bads / sum(bads) OVER own AS b,
        if(goods > 0 AND bads > 0, ln(g / b), 0) AS woe, if(woe = 0, 0, (g - b) * woe) AS iv_term
    FROM counts WINDOW own AS (PARTITION BY feature)
)
SELECT * EXCLUDE (g, b), sum(iv_term) OVER (PARTITION BY feature) AS feature_iv FROM evidence
