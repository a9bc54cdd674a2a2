SELECT cutoff::INT AS cutoff, count(loan_id) AS approved, count(*) FILTER (bad_loan = 1) AS defaults,
    if(approved = 0, 0, approved / (SELECT count(*) FROM scored_loans) * 100) AS approval_rate_pct,
    if(approved = 0, 0, defaults / approved * 100) AS default_rate_pct
FROM generate_series(500, 840, 20) AS cutoffs(cutoff) LEFT JOIN scored_loans ON credit_score >= cutoff
GROUP BY cutoff
