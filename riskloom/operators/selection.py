"""Feature selection: variance screening, supervised binning and Information Value filtering."""

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from riskloom import policy
from riskloom.errors import InsufficientTrainingDataError
from riskloom.functions.evidence import iv_strength
from riskloom.operators.bins import BinCounts, feature_rows
from riskloom.operators.features import coerce_numbers
from riskloom.operators.frames import (
    create_local_df,
    melt_numbers,
    name_at,
    window_rank,
    fill_missing_counts,
)
from riskloom.operators.merging import find_optimal_merge
from riskloom.operators.prebinning import quantile_prebins, tree_prebins

log = logging.getLogger(__name__)

PREBINNERS = ("quantile", "tree")

# Quantile pre-bins are half the minimum final bin size, giving the merge more candidate cuts.
QUANTILE_PREBINS = 40


def variance_screen(
    loans: DataFrame, candidates: Sequence[str] = policy.CANDIDATE_FEATURES
) -> DataFrame:
    """Classify each candidate feature as 'absent', 'constant' or 'usable' for binning."""
    features = [name for name in candidates if name in loans.columns]
    stats_df = (
        melt_numbers(coerce_numbers(loans, features), features)
        .groupBy("position")
        .agg(
            count("value").alias("non_null"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .withColumn("feature", name_at(features))
    )
    rows = [(name, name in features) for name in candidates]
    candidates_df = create_local_df(
        loans.sparkSession, rows, "feature string, present boolean"
    )
    status = (
        when(~col("present"), "absent")
        .when(col("min_value") < col("max_value"), "usable")
        .otherwise("constant")
    )
    return fill_missing_counts(candidates_df, stats_df, ["feature"]).select(
        "feature", status.alias("verdict"), "non_null", "min_value", "max_value"
    )


def fit_bins(
    loans: DataFrame,
    candidates: Sequence[str] = policy.CANDIDATE_FEATURES,
    label: str = policy.LABEL,
    prebins: str = "quantile",
    trend: str = "auto",
    min_share: float = policy.MIN_BIN_SHARE,
    cut_tolerance: float = policy.CUT_TOLERANCE,
) -> list[BinCounts]:
    """Fit supervised bins for each candidate feature in `loans`, sorted by descending IV.

    `cut_tolerance` is the relative rank error allowed for quantile cuts. Bin counts are exact.
    """
    if prebins not in PREBINNERS:
        raise ValueError(f"prebins must be one of {PREBINNERS}, not {prebins!r}")
    features = [name for name in candidates if name in loans.columns]
    numeric_df = coerce_numbers(loans, features)
    if prebins == "tree":
        counts = tree_prebins(numeric_df, features, label)
    else:
        counts = quantile_prebins(
            numeric_df, features, label, QUANTILE_PREBINS, cut_tolerance
        )
    return merge_prebins(counts, trend, min_share)


def merge_prebins(
    prebins: Iterable[BinCounts], trend: str, min_share: float = 0.0
) -> list[BinCounts]:
    """Return optimal bins per feature, highest IV first. Log and skip unbinnable features."""
    binned = []
    for counts in prebins:
        if not counts.varies:
            log.warning(
                "Skipping %s: it has fewer than two distinct values", counts.feature
            )
        elif merged := find_optimal_merge(counts, trend, min_share):
            binned.append(merged)
        else:
            log.warning(
                "Skipping %s: its values do not cover both outcomes", counts.feature
            )
    return sorted(binned, key=lambda counts: (-counts.iv, counts.feature))


def filter_by_iv(
    binned: Sequence[BinCounts], iv_floor: float = policy.IV_FLOOR
) -> list[BinCounts]:
    """Return the features with IV strictly above `iv_floor`, or raise if there are none."""
    selected = [counts for counts in binned if counts.iv > iv_floor]
    if not selected:
        max_iv = max((counts.iv for counts in binned), default=0.0)
        raise InsufficientTrainingDataError(
            f"No feature has an Information Value above {iv_floor}: "
            f"{len(binned)} could be binned, and the best reaches {max_iv:.4f}."
        )
    return selected


def iv_ranking(spark: SparkSession, binned: Iterable[BinCounts]) -> DataFrame:
    """Return each feature's IV, rank and conventional predictive strength label."""
    return feature_rows(spark, binned).select(
        "feature",
        "iv",
        window_rank("iv").alias("iv_rank"),
        iv_strength(col("iv")).alias("strength"),
    )
