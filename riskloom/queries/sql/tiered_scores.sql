-- The score history with each row's tier.
SELECT * FROM scored_results JOIN $tiers ON credit_score BETWEEN low AND high
