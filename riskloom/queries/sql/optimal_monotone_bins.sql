WITH best AS (
    SELECT feature, first(bins ORDER BY iv DESC, len(bins), bins) AS bins
    FROM $prebin_merges WHERE length(shape) <= 1 GROUP BY feature
)
SELECT feature, bin_no::INT AS bin_no, bin.lo, bin.hi, bin.goods::BIGINT AS goods,
    bin.bads::BIGINT AS bads, bin.woe, bin.iv_term
FROM (SELECT feature, generate_subscripts(bins, 1) AS bin_no, unnest(bins) AS bin FROM best)
