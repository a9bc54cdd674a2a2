WITH judged AS (
    SELECT unnest(['incumbent', 'challenger']) AS grp, unnest([predicted_proba, rival]) AS p, bad_loan
    FROM $paired_predictions
)
SELECT model, coalesce(loans, 0) AS loans, coalesce(defaults, 0) AS defaults, mean_proba, auc, gini, ks
FROM (VALUES ('incumbent'), ('challenger')) AS models(model) LEFT JOIN $ranking_quality ON grp = model
