WITH matched AS (
    SELECT strftime(scored_at, '%Y-%m') AS score_month, bad_loan, credit_score, predicted_proba,
        unnest(range(200)) AS k
    FROM scored_results JOIN loan_applications USING (loan_id)
    WHERE scored_at IS NOT NULL
), points AS (
    SELECT score_month, count(*) AS scores, sum(bad_loan)::BIGINT AS defaults,
        100 * avg((credit_score >= 660)::INT) AS approval_rate_pct,
        avg((predicted_proba * 199 <= k)::INT) FILTER (bad_loan = 1)
            - avg((predicted_proba * 199 <= k)::INT) FILTER (bad_loan = 0) AS gap
    FROM matched GROUP BY score_month, k
)
SELECT score_month, scores, defaults, approval_rate_pct, max(abs(gap)) AS ks FROM points GROUP BY ALL
