"""Convert a probability of default to a credit score, risk tier and score band."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import element_at, greatest, least, lit, log2, rint, when

from riskloom import policy
from riskloom.functions.numbers import clamp, nan_to_null
from riskloom.policy import Tier

# Probabilities are clipped this far from 0 and 1 to keep the log-odds finite.
PROBABILITY_MARGIN = 1e-6


def predicted_class(probability: Column, threshold: float = 0.5) -> Column:
    """Return 1 if the probability of default is strictly above `threshold`, otherwise 0."""
    return (probability > threshold).cast("int")


def raw_score(
    probability: Column,
    base_score: float = policy.BASE_SCORE,
    points_to_double_odds: float = policy.POINTS_TO_DOUBLE_ODDS,
    base_odds: float = policy.BASE_ODDS,
) -> Column:
    """Compute scorecard points, which rise by a fixed step each time the repayment odds double."""
    p = least(
        greatest(probability, lit(PROBABILITY_MARGIN)), lit(1 - PROBABILITY_MARGIN)
    )
    points = base_score + points_to_double_odds * log2((1 / base_odds) * (1 - p) / p)
    return when(nan_to_null(probability).isNotNull(), points)


def credit_score(raw: Column, raw_min: float | None, raw_max: float | None) -> Column:
    """Min-max scale a raw score from `[raw_min, raw_max]` to an integer on the published scale.

    Out-of-range scores are clamped. If `raw_min == raw_max`, the minimum score is returned.
    """
    if raw_min == raw_max:
        return when(raw.isNotNull(), policy.MIN_SCORE)
    normalized = (raw - raw_min) / (raw_max - raw_min)
    scaled = policy.MIN_SCORE + normalized * (policy.MAX_SCORE - policy.MIN_SCORE)
    return rint(clamp(scaled, policy.MIN_SCORE, policy.MAX_SCORE)).cast("int")


def risk_tier(score: Column, tiers: Sequence[Tier] = policy.RISK_TIERS) -> Column:
    """Map a score to its tier name. Null or out-of-range scores get the riskiest tier."""
    return _map_score_to_tier_value(
        score, tiers, [tier.name for tier in tiers]
    ).otherwise(tiers[-1].name)


def tier_number(score: Column, tiers: Sequence[Tier] = policy.RISK_TIERS) -> Column:
    """Return the ordinal of `risk_tier` (1 is safest), for correct sorting and fast grouping."""
    return _map_score_to_tier_value(score, tiers, range(1, len(tiers) + 1)).otherwise(
        len(tiers)
    )


def tier_name(ordinal: Column, tiers: Sequence[Tier] = policy.RISK_TIERS) -> Column:
    """Look up the tier name for a `tier_number`."""
    return element_at(lit([tier.name for tier in tiers]), ordinal)


def score_band(
    score: Column, tiers: Sequence[Tier] = policy.RISK_TIERS, open_ended: bool = False
) -> Column:
    """Return the score's tier range, e.g. '660-719'; null if out of range, unless `open_ended`."""
    if open_ended:
        score = clamp(score, tiers[-1].low, tiers[0].high)
    return _map_score_to_tier_value(
        score, tiers, [f"{tier.low}-{tier.high}" for tier in tiers]
    )


def _map_score_to_tier_value(
    score: Column, tiers: Sequence[Tier], values: Sequence
) -> Column:
    case_expr = when(score.between(tiers[0].low, tiers[0].high), values[0])
    for tier, value in zip(tiers[1:], values[1:]):
        case_expr = case_expr.when(score.between(tier.low, tier.high), value)
    return case_expr
