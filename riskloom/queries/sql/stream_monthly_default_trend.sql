WITH versions AS (
    SELECT loan_id, exported_at, loan_status,
        if(regexp_full_match(issue_d, '[A-Za-z]{3}-[0-9]{4}'), try_strptime(issue_d, '%b-%Y'), NULL) AS issued
    FROM raw_loans
), latest AS (
    SELECT * FROM versions
    QUALIFY 1 = row_number() OVER (
        PARTITION BY loan_id
        ORDER BY exported_at DESC NULLS LAST,
            CASE loan_status WHEN 'Charged Off' THEN 1 WHEN 'Fully Paid' THEN 2 ELSE 3 END,
            issued DESC NULLS LAST
    )
)
SELECT strftime(issued, '%Y-%m') AS issue_month, count(*) AS total_loans,
    count(*) FILTER (loan_status = 'Charged Off') AS defaults,
    ((20000 * defaults + total_loans) // (2 * total_loans) * 0.01)::DECIMAL(5, 2) AS default_rate_pct
FROM latest
WHERE issued IS NOT NULL AND loan_status IN ('Fully Paid', 'Charged Off')
GROUP BY 1
