WITH steps AS (
    SELECT predicted_proba AS threshold, count(*) FILTER (bad_loan = 0) AS goods,
        count(*) FILTER (bad_loan = 1) AS bads
    FROM scored_loans GROUP BY ALL
), points AS (
    SELECT (sum(goods) OVER downwards)::BIGINT AS false_positives,
        (sum(bads) OVER downwards)::BIGINT AS true_positives, threshold
    FROM steps WINDOW downwards AS (ORDER BY threshold DESC)
    QUALIFY row_number() OVER downwards = 1 OR [goods, bads] IS DISTINCT FROM lead([goods, bads]) OVER downwards
    UNION ALL
    SELECT 0, 0, NULL
)
SELECT *, false_positives / nullif(max(false_positives) OVER (), 0) AS fpr,
    true_positives / nullif(max(true_positives) OVER (), 0) AS tpr
FROM points
