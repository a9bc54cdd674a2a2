-- The risk tiers and their score ranges.
SELECT *, low || '-' || high AS score_band
FROM (VALUES
    (1, 'Super Prime', 800, 900),
    (2, 'Prime', 720, 799),
    (3, 'Near Prime', 660, 719),
    (4, 'Subprime', 600, 659),
    (5, 'Deep Subprime', 300, 599)
) AS tier(tier_no, risk_tier, low, high)
