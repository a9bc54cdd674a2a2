WITH slots AS (
    SELECT feature, bin_no FROM scorecard_bins UNION SELECT feature, NULL FROM scorecard_bins
), counts AS (
    SELECT slots.feature, coalesce(slots.bin_no::VARCHAR, 'Missing') AS bin_label,
        count(*) FILTER (bad_loan = 0) AS goods, count(*) FILTER (bad_loan = 1) AS bads
    FROM slots LEFT JOIN $binned_values AS cell
        ON cell.feature = slots.feature AND cell.bin_no IS NOT DISTINCT FROM slots.bin_no
    GROUP BY ALL
), evidence AS (
    SELECT *, goods / sum(goods) OVER own AS g, bads / sum(bads) OVER own AS b,
        goods > 0 AND bads > 0 AS mixed, if(mixed, ln(g / b), 0) AS woe, if(mixed, (g - b) * woe, 0) AS iv,
        if(mixed, (g * ln(2 * g / (g + b)) + b * ln(2 * b / (g + b))) / 2, 0) AS js
    FROM counts WINDOW own AS (PARTITION BY feature)
)
SELECT feature, bin_label, goods + bads AS loans, goods, bads,
    if(loans = 0, 0, loans / (SELECT count(*) FROM loan_applications)) AS share,
    if(loans = 0, 0, bads / loans) AS event_rate, woe, iv, js
FROM (
    SELECT feature, bin_label, goods, bads, woe, iv, js FROM evidence
    UNION ALL
    SELECT feature, 'Totals', sum(goods)::BIGINT, sum(bads)::BIGINT, NULL, sum(iv), sum(js)
    FROM evidence GROUP BY feature
)
