WITH cells AS $loan_values, sorted AS (
    SELECT feature, list(x ORDER BY x) AS xs FROM cells WHERE x IS NOT NULL GROUP BY feature
), starts AS (
    SELECT DISTINCT feature,
        unnest(list_select(xs, [greatest(1, (k * len(xs) + 19) // 20) FOR k IN range(20)])) AS start
    FROM sorted
), bins AS (
    SELECT feature, start, row_number() OVER upwards AS bin_no, lead(start) OVER upwards AS hi
    FROM starts WINDOW upwards AS (PARTITION BY feature ORDER BY start)
)
SELECT cells.feature, coalesce(bin_no, 0)::INT AS bin_no, if(bin_no > 1, start, NULL) AS lo, hi,
    count(*) FILTER (bad_loan = 0) AS goods, count(*) FILTER (bad_loan = 1) AS bads
FROM cells LEFT JOIN bins ON bins.feature = cells.feature AND x >= start AND (x < hi OR hi IS NULL)
GROUP BY 1, 2, 3, 4
