WITH counts AS (
    SELECT label, count(*) FILTER (bad_loan = class) AS support,
        count(*) FILTER ((predicted_proba > 0.5)::INT = class) AS predicted,
        count(*) FILTER (bad_loan = class AND (predicted_proba > 0.5)::INT = class) AS correct
    FROM (VALUES (0, 'Fully Paid'), (1, 'Charged Off')) AS outcome(class, label)
    LEFT JOIN scored_loans ON class IN (bad_loan, (predicted_proba > 0.5)::INT)
    GROUP BY label
), classes AS (
    SELECT *, correct / greatest(predicted, 1) AS p, correct / greatest(support, 1) AS r,
        if(p + r = 0, 0, 2 * p * r / (p + r)) AS f1, support / greatest(sum(support) OVER (), 1) AS weight
    FROM counts
)
SELECT label, p AS "precision", r AS recall, f1, support FROM classes
UNION ALL
SELECT 'accuracy', NULL, NULL, sum(correct) / greatest(sum(support), 1), sum(support)::BIGINT FROM classes
UNION ALL
SELECT 'macro avg', avg(p), avg(r), avg(f1), sum(support)::BIGINT FROM classes
UNION ALL
SELECT 'weighted avg', sum(p * weight), sum(r * weight), sum(f1 * weight), sum(support)::BIGINT FROM classes
