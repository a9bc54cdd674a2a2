-- The scored loans with their tier.
SELECT * FROM scored_loans JOIN $tiers ON credit_score BETWEEN low AND high
