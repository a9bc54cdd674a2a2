WITH gaps AS (
    UNPIVOT (
        SELECT count_if(
            COLUMNS(*) IS NULL OR typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan'
        )::BIGINT
        FROM raw_loans
    ) ON COLUMNS(*) INTO NAME column_name VALUE missing
)
SELECT column_name, missing,
    missing / (SELECT count(*) FROM raw_loans) AS missing_share,
    missing / (SELECT count(*) FROM raw_loans) > 0.4 AS too_sparse,
    rank() OVER (ORDER BY missing DESC)::INT AS sort_rank
FROM gaps
WHERE missing > 0
