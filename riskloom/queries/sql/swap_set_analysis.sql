WITH decided AS (
    SELECT bad_loan, credit_score >= 660 AS by_incumbent,
        rank() OVER (ORDER BY rival) <= count(*) FILTER (credit_score >= 660) OVER () AS by_rival
    FROM $paired_predictions
)
SELECT decision, count(bad_loan) AS loans, count(*) FILTER (bad_loan = 1) AS defaults,
    avg(bad_loan) AS default_rate
FROM (VALUES
    ('still approved', true, true),
    ('swapped out', true, false),
    ('swapped in', false, true),
    ('still declined', false, false)
) AS decisions(decision, by_incumbent, by_rival)
LEFT JOIN decided USING (by_incumbent, by_rival)
GROUP BY decision
