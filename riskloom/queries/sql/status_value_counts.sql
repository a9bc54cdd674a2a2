SELECT scope, loan_status, count(*) AS loans,
    count(*) / sum(count(*)) OVER (PARTITION BY scope) AS share,
    rank() OVER (PARTITION BY scope ORDER BY count(*) DESC)::INT AS sort_rank
FROM (
    SELECT 'all' AS scope, loan_status FROM raw_loans WHERE loan_status IS NOT NULL
    UNION ALL
    SELECT 'closed', loan_status FROM $closed_loans
)
GROUP BY scope, loan_status
