WITH judged AS (SELECT 0 AS grp, predicted_proba AS p, bad_loan FROM scored_loans),
    widest AS (SELECT * FROM $ks_curve WHERE is_ks),
    quality AS $ranking_quality
SELECT count(*) AS loans, count(*) FILTER (bad_loan = 1) AS defaults,
    (SELECT gap FROM widest) AS ks, (SELECT threshold FROM widest) AS ks_threshold,
    (SELECT auc FROM quality) AS auc, (SELECT gini FROM quality) AS gini,
    100 * avg((credit_score >= 660)::INT) AS approval_rate_pct
FROM scored_loans
