-- Equal-width counts of the enclosing statement's observed(feature, x, bins).
WITH ranges AS (
    SELECT feature, bins,
        min(x) - CASE WHEN min(x) = max(x) THEN 0.5 ELSE 0 END AS low,
        max(x) + CASE WHEN min(x) = max(x) THEN 0.5 ELSE 0 END AS high
    FROM observed WHERE NOT isnan(x) GROUP BY ALL
), edges AS (
    SELECT feature, bins, bin_no, low + (bin_no - 1) * ((high - low) / bins) AS lo,
        CASE WHEN bin_no = bins THEN high ELSE low + bin_no * ((high - low) / bins) END AS hi
    FROM (SELECT *, unnest(generate_series(1, bins))::INT AS bin_no FROM ranges)
)
SELECT edges.feature, bin_no, lo, hi, count(x) AS loans
FROM edges LEFT JOIN observed
    ON observed.feature = edges.feature AND x >= lo AND (x < hi OR x = hi AND bin_no = edges.bins)
GROUP BY ALL
