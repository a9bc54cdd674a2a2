WITH saved AS (
    SELECT map(list(param), list(param_value)) AS number FROM scorecard_params
), slots AS (
    SELECT feature, bin_no, nullif(lo, '-inf') AS lo, nullif(hi, 'inf') AS hi, woe FROM scorecard_bins
    UNION
    SELECT feature, NULL, NULL, NULL, 0 FROM scorecard_bins
), priced AS (
    SELECT *, 600 / (number['raw_max'] - number['raw_min']) AS stretch,
        300 + stretch * (600 + 20 * log2(19 / exp(number['intercept'])) - number['raw_min']) AS neutral,
        stretch * 20 * log2(exp(-number[feature] * woe)) AS gain
    FROM (SELECT *, (SELECT number FROM saved) AS number FROM slots)
)
SELECT priced.feature, priced.bin_no, lo, hi,
    neutral / (SELECT count(DISTINCT feature) FROM scorecard_bins) + gain AS points,
    count(loan_id) AS loans, count(*) FILTER (bad_loan = 1) AS defaults
FROM priced LEFT JOIN $binned_values AS cell
    ON cell.feature = priced.feature AND cell.bin_no IS NOT DISTINCT FROM priced.bin_no
GROUP BY 1, 2, 3, 4, 5
