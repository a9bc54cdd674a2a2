WITH raw AS (
    SELECT loan_id, least(greatest(predicted_proba, 1e-6), 1 - 1e-6) AS p,
        CASE WHEN NOT isnan(predicted_proba) THEN 600 + 20 * log2(19 * (1 - p) / p) END AS raw_score
    FROM model_predictions
), scaled AS (
    SELECT *, raw_score - min(raw_score) OVER () AS above,
        max(raw_score) OVER () - min(raw_score) OVER () AS span,
        round_even(300 + if(span = 0, above, 600 * above / span), 0)::INT AS credit_score
    FROM raw
)
SELECT loan_id, raw_score, credit_score, coalesce(risk_tier, 'Deep Subprime') AS risk_tier, score_band
FROM scaled LEFT JOIN $tiers ON credit_score BETWEEN low AND high
