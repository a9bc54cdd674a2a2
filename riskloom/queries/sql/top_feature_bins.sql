WITH bins AS $binning_table, ranked AS (
    SELECT feature, iv AS feature_iv, row_number() OVER (ORDER BY iv DESC, feature)::INT AS iv_rank
    FROM bins WHERE bin_label = 'Totals'
)
SELECT feature, bin_label::INT AS bin_no, iv_rank, feature_iv, loans, woe
FROM bins JOIN ranked USING (feature)
WHERE iv_rank <= 3 AND bin_label NOT IN ('Missing', 'Totals')
