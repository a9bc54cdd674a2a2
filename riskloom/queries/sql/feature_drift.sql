WITH booked AS (
    SELECT feature, coalesce(bin_no, -1) AS slot, count(*) / sum(count(*)) OVER (PARTITION BY feature) AS e
    FROM $binned_values GROUP BY 1, 2
), running AS (
    SELECT feature, coalesce(bin_no, -1) AS slot, count(*) / sum(count(*)) OVER (PARTITION BY feature) AS a
    FROM $binned_open_loans GROUP BY 1, 2
), floored AS (
    SELECT feature, greatest(e, 0.0001) AS e, greatest(a, 0.0001) AS a
    FROM booked FULL JOIN running USING (feature, slot)
    WHERE EXISTS (FROM booked) AND EXISTS (FROM running)
)
SELECT feature, sum((a - e) * ln(a / e)) AS psi,
    CASE WHEN psi < 0.10 THEN 'Stable' WHEN psi <= 0.25 THEN 'Moving' WHEN psi > 0.25 THEN 'Shifted' END AS verdict
FROM (SELECT DISTINCT feature FROM scorecard_bins) LEFT JOIN floored USING (feature)
GROUP BY feature
