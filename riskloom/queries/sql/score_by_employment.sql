WITH sums AS (
    SELECT emp_length, count(*) AS n, sum(credit_score) AS points,
        sum((predicted_proba * 1000000)::BIGINT) AS millionths
    FROM scored_results JOIN loan_applications USING (loan_id)
    GROUP BY emp_length
)
SELECT emp_length, n AS total_loans,
    (((20 * points + n) // (2 * n))::INT * 0.1)::DECIMAL(5, 1) AS avg_credit_score,
    (((millionths + 50 * n) // (100 * n))::INT * 0.01)::DECIMAL(5, 2) AS avg_default_prob_pct,
    rank() OVER (ORDER BY avg_credit_score DESC)::INT AS sort_rank
FROM sums
