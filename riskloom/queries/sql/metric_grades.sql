WITH cuts(metric, acceptable, good, excellent) AS (
    VALUES ('ks', 0.30, 0.40, 0.50), ('gini', 0.30, 0.45, 0.60), ('auc', 0.60, 0.70, 0.80)
), measured AS (
    SELECT metric, metric_value, round(metric_value, 14) AS x
    FROM $evaluate_model UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (ks, gini, auc))
)
SELECT metric, metric_value,
    CASE WHEN x < acceptable THEN 'Poor' WHEN x < good THEN 'Acceptable'
        WHEN x <= excellent THEN 'Good' WHEN x > excellent THEN 'Excellent' END AS rating
FROM measured JOIN cuts USING (metric)
