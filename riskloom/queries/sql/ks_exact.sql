WITH judged AS (SELECT 0 AS grp, predicted_proba AS p, bad_loan FROM scored_loans)
SELECT coalesce(max(loans - defaults), 0) AS goods, coalesce(max(defaults), 0) AS bads, max(ks) AS ks,
    max(threshold) AS threshold
FROM $ranking_quality
