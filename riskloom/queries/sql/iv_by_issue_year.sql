WITH counts AS (
    SELECT feature, issue_year, count(*) FILTER (bad_loan = 0) AS goods, count(*) FILTER (bad_loan = 1) AS bads
    FROM $binned_values WHERE issue_year IS NOT NULL GROUP BY feature, issue_year, bin_no
), shares AS (
    SELECT *, goods / sum(goods) OVER own AS g, bads / sum(bads) OVER own AS b
    FROM counts WINDOW own AS (PARTITION BY feature, issue_year)
)
SELECT feature, issue_year, sum(goods + bads)::BIGINT AS loans, sum(bads)::BIGINT AS defaults,
    sum(if(goods > 0 AND bads > 0, (g - b) * ln(g / b), 0)) AS iv
FROM shares
GROUP BY ALL
