WITH sizes AS (
    SELECT count(*) AS n, sum(bad_loan) AS bads, (3 * n + 9) // 10 AS test,
        (2 * test * bads + n) // (2 * n) AS test_bads
    FROM loan_applications
), sides AS (
    SELECT unnest(['test', 'train']) AS split, unnest([test, n - test]) AS loans,
        unnest([test_bads, bads - test_bads])::BIGINT AS defaults
    FROM sizes
)
SELECT *, defaults / loans AS default_rate FROM sides WHERE loans > 0
