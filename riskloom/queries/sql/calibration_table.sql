WITH placed AS (
    SELECT predicted_proba AS p, bad_loan,
        least(9, 10 * count(*) OVER upwards // count(*) OVER ()) AS tenths_reached
    FROM scored_loans WINDOW upwards AS (ORDER BY predicted_proba)
)
SELECT row_number() OVER (ORDER BY min(p))::INT AS group_no, min(p) AS min_proba, max(p) AS max_proba,
    count(*) AS loans, sum(bad_loan)::BIGINT AS defaults, avg(p) AS mean_proba,
    avg(bad_loan) AS default_rate, (defaults - sum(p)) / nullif(sqrt(sum(p * (1 - p))), 0) AS z_score,
    avg((bad_loan - p) ** 2) AS brier
FROM placed
GROUP BY tenths_reached
