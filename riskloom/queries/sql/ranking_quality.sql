-- AUC by rank sums, and KS, per grp of the enclosing statement's judged(grp, p, bad_loan).
WITH ranked AS (
    SELECT *, (rank() OVER upwards + count(*) OVER upwards) / 2 AS mid_rank,
        sum(bad_loan) OVER upwards / nullif(sum(bad_loan) OVER own, 0)
            - sum(1 - bad_loan) OVER upwards / nullif(sum(1 - bad_loan) OVER own, 0) AS gap
    FROM judged WINDOW own AS (PARTITION BY grp), upwards AS (PARTITION BY grp ORDER BY p)
)
SELECT grp, count(*) AS loans, sum(bad_loan)::BIGINT AS defaults, avg(p) AS mean_proba,
    (sum(mid_rank * bad_loan) - defaults * (defaults + 1) / 2) / nullif(defaults * (loans - defaults), 0) AS auc,
    2 * auc - 1 AS gini, max(abs(gap)) AS ks,
    first(p ORDER BY round(abs(gap), 13) DESC, p) FILTER (gap IS NOT NULL) AS threshold
FROM ranked
GROUP BY grp
