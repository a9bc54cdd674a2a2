WITH placed AS (
    SELECT *, row_number() OVER (ORDER BY credit_score DESC, loan_id) - 1 AS i, count(*) OVER () AS n
    FROM scored_loans
), deciles AS (
    SELECT if(i = 0, 1, ceil(10 * i / (n - 1)))::INT AS decile, count(*) AS loans,
        sum(bad_loan)::BIGINT AS defaults, min(credit_score) AS min_score, max(credit_score) AS max_score,
        round_even(avg(credit_score), 0) AS avg_score
    FROM placed GROUP BY 1
)
SELECT *, round_even(defaults / loans * 100 * 100, 0) / 100 AS bad_rate_pct,
    (sum(defaults) OVER (ORDER BY decile))::BIGINT AS cum_defaults,
    round_even(cum_defaults / nullif(sum(defaults) OVER (), 0) * 100 * 100, 0) / 100 AS cum_capture_pct
FROM deciles
