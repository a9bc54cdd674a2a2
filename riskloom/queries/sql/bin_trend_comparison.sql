WITH trends AS (
    SELECT feature, unnest(['ascending', 'descending', 'peak', 'valley']) AS trend,
        unnest(['+', '-', '+-', '-+']) AS allowed
    FROM (SELECT DISTINCT feature FROM $loan_values)
), reached AS (
    SELECT feature, shape, max(iv) AS iv FROM $prebin_merges GROUP BY ALL
)
SELECT feature, trend, max(iv) FILTER (contains(allowed, shape)) AS iv
FROM trends LEFT JOIN reached USING (feature)
GROUP BY ALL
