"""Scorecard explainability: points per bin and decline reasons per loan.

The score is linear in the WoE encodings, so it decomposes into a sum of points per feature. That
sum is the credit score before rounding and clipping to the score range.
"""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from riskloom import policy
from riskloom.functions.outcomes import loans_and_defaults
from riskloom.operators.scorecard import Scorecard
from riskloom.operators.woe import encode, fill_empty_bins, melt_bins


def scorecard_points(
    loans: DataFrame, scorecard: Scorecard, label: str = policy.LABEL
) -> DataFrame:
    """Return the points and the loan and default counts per bin.

    `bin_no` is null for the missing-value bin. The baseline score, at which all encodings are 0,
    is split equally among the features.
    """
    bins = scorecard.bins
    baseline_score, points_per_woe = _score_coefficients(scorecard)
    coefficient = lit([points_per_woe[binning.feature] for binning in bins])[
        col("position")
    ]
    points = baseline_score / len(bins) + coefficient * col("encoding")
    loans_by_bin = melt_bins(loans, bins, [label]).groupBy("position", "slot")
    return (
        fill_empty_bins(loans_by_bin.agg(*loans_and_defaults(label)), bins)
        .orderBy("position", asc_nulls_last("bin_no"))
        .select(
            "feature", "bin_no", "lo", "hi", points.alias("points"), "loans", "defaults"
        )
    )


def decline_reasons(
    loans: DataFrame,
    scorecard: Scorecard,
    cutoff: int = policy.APPROVAL_CUTOFF,
    top_n: int = 3,
) -> DataFrame:
    """Return the `top_n` features by points lost for each loan below the cutoff.

    Points lost are relative to the feature's best bin. Reasons are ranked within each row to avoid
    a shuffle.
    """
    _, points_per_woe = _score_coefficients(scorecard)
    point_deltas = []
    for binning in scorecard.bins:
        coefficient = points_per_woe[binning.feature]
        delta = coefficient * col(binning.encoded_column) - max(
            coefficient * woe for woe in binning.woes
        )
        point_deltas.append(
            struct(delta.alias("change"), lit(binning.feature).alias("feature"))
        )
    top_reasons = F.slice(sort_array(array(*point_deltas)), 1, top_n)
    reasons = posexplode(when(col("credit_score") < cutoff, top_reasons))
    return (
        scorecard.score_encoded(encode(loans, scorecard.bins))
        .select(policy.KEY, "credit_score", reasons.alias("place", "reason"))
        .filter("reason.change < 0")
        .selectExpr(
            policy.KEY,
            "credit_score",
            "place + 1 AS reason_no",
            "reason.feature",
            "-reason.change AS points_lost",
        )
    )


def _score_coefficients(scorecard: Scorecard) -> tuple[float, Mapping[str, float]]:
    """Return the baseline score (all encodings 0) and each feature's points per unit of WoE."""
    scale, model = scorecard.scale, scorecard.model
    raw_range = scale.raw_max - scale.raw_min
    scale_factor = (
        (policy.MAX_SCORE - policy.MIN_SCORE) / raw_range if raw_range else 0.0
    )
    points_per_log_odds = -policy.POINTS_TO_DOUBLE_ODDS / math.log(2)
    raw_baseline = policy.BASE_SCORE + points_per_log_odds * (
        model.intercept + math.log(policy.BASE_ODDS)
    )
    points_per_woe = {
        binning.feature: scale_factor
        * points_per_log_odds
        * model.coefficients[binning.encoded_column]
        for binning in scorecard.bins
    }
    return (
        policy.MIN_SCORE + scale_factor * (raw_baseline - scale.raw_min),
        points_per_woe,
    )
