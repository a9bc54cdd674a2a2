WITH filled AS (
    SELECT coalesce(given, median(given) OVER ()) AS x
    FROM (SELECT if(isnan(dti), NULL, dti) AS given FROM $closed_loans)
), observed AS (
    SELECT 'before' AS feature, x, 50 AS bins FROM filled
    UNION ALL
    SELECT 'after', least(x, quantile_cont(x, 0.99) OVER ()), 50 FROM filled
)
SELECT feature AS stage, * EXCLUDE (feature) FROM $histogram
