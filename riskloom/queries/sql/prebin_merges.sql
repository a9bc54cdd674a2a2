-- Every merge of a feature's pre-bins whose default rate changes direction at most once.
WITH RECURSIVE prebins AS MATERIALIZED (
    SELECT *, sum(goods) OVER own AS all_goods, sum(bads) OVER own AS all_bads
    FROM $quantile_prebins WINDOW own AS (PARTITION BY feature)
), spans AS MATERIALIZED (
    SELECT *, bads / (goods + bads) AS rate, ln(goods / all_goods / (bads / all_bads)) AS woe,
        (goods / all_goods - bads / all_bads) * woe AS iv_term
    FROM (
        SELECT a.feature, a.bin_no AS start, b.bin_no AS stop, a.lo, b.hi, a.all_goods, a.all_bads,
            sum(b.goods) OVER onwards AS goods, sum(b.bads) OVER onwards AS bads
        FROM prebins AS a JOIN prebins AS b ON a.feature = b.feature AND a.bin_no BETWEEN 1 AND b.bin_no
        WINDOW onwards AS (PARTITION BY a.feature, a.bin_no ORDER BY b.bin_no)
    )
    WHERE goods > 0 AND bads > 0
), paths AS (
    SELECT feature, stop, hi, rate, iv_term AS iv, '' AS shape,
        [{lo: lo, hi: hi, goods: goods, bads: bads, woe: woe, iv_term: iv_term}] AS bins
    FROM spans WHERE start = 1
    UNION ALL
    SELECT * FROM (
        SELECT s.feature, s.stop, s.hi, s.rate, p.iv + s.iv_term,
            replace(replace(p.shape || if(s.rate > p.rate, '+', '-'), '++', '+'), '--', '-') AS turns,
            list_append(p.bins, {lo: lo, hi: s.hi, goods: goods, bads: bads, woe: woe, iv_term: iv_term})
        FROM paths AS p
        JOIN spans AS s ON s.feature = p.feature AND s.start = p.stop + 1 AND s.rate <> p.rate
    )
    WHERE length(turns) <= 2
)
SELECT feature, shape, iv, bins FROM paths WHERE hi IS NULL
