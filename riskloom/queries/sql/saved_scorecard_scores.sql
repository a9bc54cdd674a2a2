-- The saved scorecard applied to the enclosing statement's encoded(row_no, loan_id, feature, woe).
WITH saved AS (
    SELECT map(list(param), list(param_value)) AS number FROM scorecard_params
), predicted AS (
    SELECT loan_id, (SELECT number FROM saved) AS number, sum(param_value * woe) AS evidence
    FROM encoded JOIN scorecard_params ON param = feature
    GROUP BY row_no, loan_id
), scored AS (
    SELECT loan_id, 1 / (1 + exp(-(number['intercept'] + evidence))) AS predicted_proba,
        least(greatest(predicted_proba, 1e-6), 1 - 1e-6) AS p,
        600 + 20 * log2(19 * (1 - p) / p) AS raw_score,
        (raw_score - number['raw_min']) / (number['raw_max'] - number['raw_min']) AS place,
        round_even(300 + 600 * least(greatest(place, 0), 1), 0)::INT AS credit_score
    FROM predicted
)
SELECT * FROM scored JOIN $tiers ON credit_score BETWEEN low AND high
