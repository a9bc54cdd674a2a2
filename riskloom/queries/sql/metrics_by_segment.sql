WITH judged AS (
    SELECT [dimension, segment] AS grp, predicted_proba AS p, bad_loan
    FROM (SELECT * REPLACE (term::VARCHAR AS term), year(issue_d)::VARCHAR AS issue_year FROM scored_loans)
    UNPIVOT (segment FOR dimension IN (grade, home_ownership, term, issue_year))
)
SELECT grp[1] AS dimension, grp[2] AS segment, loans, defaults, auc, gini, ks FROM $ranking_quality
