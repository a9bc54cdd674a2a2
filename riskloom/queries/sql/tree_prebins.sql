WITH RECURSIVE points AS MATERIALIZED (
    SELECT feature, x, count(*) FILTER (bad_loan = 0) AS goods, count(*) FILTER (bad_loan = 1) AS bads
    FROM $loan_values WHERE x IS NOT NULL GROUP BY ALL
), nodes AS (
    SELECT DISTINCT feature, '-inf'::DOUBLE AS lo, 'inf'::DOUBLE AS hi FROM points
    UNION ALL
    SELECT feature, unnest([lo, cut]), unnest([cut, hi])
    FROM (
        SELECT *, lg * lb / (lg + lb) + (g - lg) * (b - lb) / (g + b - lg - lb) AS impurity
        FROM (
            SELECT feature, lo, hi, (x + lead(x) OVER upwards) / 2 AS cut,
                sum(goods) OVER upwards AS lg, sum(bads) OVER upwards AS lb,
                sum(goods) OVER node AS g, sum(bads) OVER node AS b
            FROM nodes JOIN points USING (feature)
            WHERE x >= lo AND x < hi
            WINDOW node AS (PARTITION BY feature, lo), upwards AS (PARTITION BY feature, lo ORDER BY x)
        ) JOIN (SELECT feature, sum(goods + bads) AS n FROM points GROUP BY feature) USING (feature)
        WHERE 20 * least(lg + lb, g + b - lg - lb) >= n AND lg * b <> lb * g
        QUALIFY row_number() OVER (PARTITION BY feature, lo ORDER BY round(impurity, 10), cut) = 1
    )
), leaves AS (
    SELECT feature, lo, min(hi) AS hi FROM nodes GROUP BY ALL
)
SELECT feature, row_number() OVER (PARTITION BY feature ORDER BY leaves.lo)::INT AS bin_no,
    nullif(leaves.lo, '-inf') AS lo, nullif(leaves.hi, 'inf') AS hi,
    sum(goods)::BIGINT AS goods, sum(bads)::BIGINT AS bads
FROM leaves JOIN points USING (feature)
WHERE x >= leaves.lo AND x < leaves.hi
GROUP BY feature, leaves.lo, leaves.hi
