WITH measures AS (
    SELECT credit_score::DOUBLE AS credit_score, predicted_proba, bad_loan::DOUBLE AS bad_loan,
        least(greatest(predicted_proba, 1e-6), 1 - 1e-6) AS p, 600 + 20 * log2(19 * (1 - p) / p) AS raw_score
    FROM scored_loans
    UNION ALL
    SELECT NULL, NULL, NULL, NULL, NULL
)
SELECT measure, count(x) AS n, avg(x) AS mean_value, stddev_samp(x) AS std_sample,
    stddev_pop(x) AS std_population, min(x) AS min_value, quantile_cont(x, 0.25) AS p25,
    quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM measures UNPIVOT INCLUDE NULLS (x FOR measure IN (credit_score, predicted_proba, bad_loan, raw_score))
GROUP BY measure
