"""Model validation: holdout, k-fold, out-of-time, segment, calibration and drift checks."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    element_at,
    isnan,
    lit,
    log,
    pmod,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from riskloom import policy
from riskloom.errors import InsufficientTrainingDataError
from riskloom.functions.outcomes import loans_and_defaults
from riskloom.operators.bins import FeatureBins
from riskloom.operators.bucketing import BinLookup, apply_bin_lookups
from riskloom.operators.curve_blocks import BLOCK, RANGE, CurveBlocks
from riskloom.operators.decisions import classification_report, confusion_counts
from riskloom.operators.discrimination import class_curve, ranking_metrics
from riskloom.operators.frames import conform_to_schema, melt_text, name_at
from riskloom.operators.logistic import count_patterns, fit_logistic
from riskloom.operators.prebinning import quantile_prebins
from riskloom.operators.sampling import TEST, TRAIN
from riskloom.operators.woe import compute_bin_woe, with_features
from riskloom.session import run_concurrently

MIN_SHARE = 0.0001


def fit_and_predict(
    encoded: DataFrame,
    columns: Sequence[str],
    label: str = policy.LABEL,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Fit on the train split and predict a probability for every pattern in both splits.

    The loans are scanned once. Fitting and evaluation then use the patterns and their `weight`.
    """
    patterns = count_patterns(encoded, [*columns, label, "split", *keep])
    model = fit_logistic(patterns.filter(col("split") == TRAIN), columns, label)
    return patterns.withColumn("predicted_proba", model.probability())


def holdout_evaluation(predictions: DataFrame, label: str = policy.LABEL) -> DataFrame:
    """Compute confusion counts and AUC per split from the output of `fit_and_predict`."""
    by = ["split"]
    metrics = ranking_metrics(
        class_curve(predictions, by, label=label, weight="weight"), by
    )
    counts = confusion_counts(predictions, by, label=label, weight="weight")
    return metrics.join(counts, by).select(
        *by, "loans", "defaults", *counts.columns[1:], "auc"
    )


def holdout_report(predictions: DataFrame, label: str = policy.LABEL) -> DataFrame:
    """Compute precision, recall and F1 on the test split of the `fit_and_predict` output."""
    test_df = predictions.filter(col("split") == TEST)
    return classification_report(
        confusion_counts(test_df, label=label, weight="weight")
    )


def cross_validation(
    encoded: DataFrame,
    columns: Sequence[str],
    num_folds: int = 5,
    label: str = policy.LABEL,
    seed: int = policy.SEED,
) -> DataFrame:
    """Compute out-of-fold calibration and ranking metrics for each fold.

    Folds are assigned by hashing the loan id, so duplicates share a fold. Loans are scanned once.
    """
    fold = (pmod(xxhash64(lit(seed), policy.KEY), num_folds) + 1).cast("int")
    patterns = count_patterns(
        encoded.withColumn("fold", fold), [*columns, label, "fold"]
    )

    def fit_excluding_fold(fold_id: int) -> Column:
        return fit_logistic(
            patterns.filter(col("fold") != fold_id), columns, label
        ).probability()

    tasks = (
        partial(fit_excluding_fold, fold_id) for fold_id in range(1, num_folds + 1)
    )
    oof_proba = element_at(
        array(*run_concurrently(encoded.sparkSession, *tasks)), col("fold")
    )
    predictions = patterns.withColumn("predicted_proba", oof_proba)
    curve = class_curve(predictions, ["fold"], label=label, weight="weight")
    metrics = ranking_metrics(curve, ["fold"])
    return metrics.select(
        "fold", "loans", "defaults", "mean_proba", "auc", "gini", "ks"
    )


def out_of_time_validation(
    encoded: DataFrame,
    columns: Sequence[str],
    first_test_year: int,
    label: str = policy.LABEL,
) -> DataFrame:
    """Fit on loans issued before `first_test_year` and compute calibration and AUC per issue year.

    Loans without an issue date are excluded. If no model can be fitted, only counts are populated.
    """
    year = F.year("issue_d")
    split_df = encoded.filter(col("issue_d").isNotNull()).withColumns(
        {
            "issue_year": year,
            "split": when(year < first_test_year, TRAIN).otherwise(TEST),
        }
    )
    by = ["issue_year", "split"]
    try:
        predictions = fit_and_predict(split_df, columns, label, keep=["issue_year"])
    except InsufficientTrainingDataError:
        counts = split_df.groupBy(*by).agg(*loans_and_defaults(label))
        return counts.selectExpr(
            "*", "double(NULL) AS mean_proba", "double(NULL) AS auc"
        )
    metrics = ranking_metrics(
        class_curve(predictions, by, label=label, weight="weight"), by
    )
    return metrics.select(*by, "loans", "defaults", "mean_proba", "auc")


def metrics_by_segment(
    scored: DataFrame, dimensions: Sequence[str], label: str = policy.LABEL
) -> DataFrame:
    """Compute exact AUC, Gini and KS for each non-null value of each dimension.

    Each loan is shuffled at most once, regardless of the number of dimensions. This takes several
    scans of `scored`, so it must be cheap to read and return the same rows every time.
    """

    def melt_segments(loans: DataFrame, *keep: str) -> DataFrame:
        return melt_text(loans, dimensions, [*keep, label]).filter("value IS NOT NULL")

    # Sorting is faster with the higher-cardinality column first.
    by = ["value", "position"]
    blocks = CurveBlocks(scored, copies=len(dimensions))
    coarse = class_curve(
        melt_segments(blocks.loans, BLOCK), by, probability=BLOCK, label=label
    )
    curve = blocks.refine(
        coarse, melt_segments(blocks.gathered(), RANGE, "predicted_proba"), by, label
    )
    return ranking_metrics(curve, by).select(
        name_at(dimensions).alias("dimension"),
        col("value").alias("segment"),
        "loans",
        "defaults",
        "auc",
        "gini",
        "ks",
    )


def calibration_table(
    scored: DataFrame, groups: int = 10, label: str = policy.LABEL
) -> DataFrame:
    """Compare predicted and observed defaults in up to `groups` equal-frequency probability bins.

    Tied probabilities share a bin. `z_score` is observed minus expected defaults, divided by the
    standard deviation implied by the probabilities. `brier` is their mean squared error.
    """
    (bins,) = quantile_prebins(scored, ["predicted_proba"], label, groups)
    lookup = BinLookup("predicted_proba", bins.cuts, range(1, groups + 1), missing=0)
    p = col("predicted_proba")
    residual = col(label) - col("predicted_proba")
    return (
        apply_bin_lookups(
            scored.filter(~isnan(p) & p.isNotNull()), {"group_no": lookup}, "int"
        )
        .groupBy("group_no")
        .agg(
            F.min(p).alias("min_proba"),
            F.max(p).alias("max_proba"),
            *loans_and_defaults(label),
            avg(p).alias("mean_proba"),
            avg(label).alias("default_rate"),
            try_divide(F.sum(residual), sqrt(F.sum(p * (1 - p)))).alias("z_score"),
            avg(residual * residual).alias("brier"),
        )
        .orderBy("group_no")
    )


def feature_drift(
    baseline: DataFrame, recent: DataFrame, bins: Sequence[FeatureBins]
) -> DataFrame:
    """Compute each feature's Population Stability Index (PSI) between `baseline` and `recent`.

    By convention, PSI below 0.10 is 'Stable' and above 0.25 is 'Shifted'. Bin shares are clipped to
    at least `MIN_SHARE`, so a bin that is empty in one population adds a large but finite term.
    `verdict` is null if either population is empty.
    """
    schema = dict.fromkeys((binning.feature for binning in bins), "double")

    def tag_population(loans: DataFrame, is_recent: int) -> DataFrame:
        numeric_df = conform_to_schema(with_features(loans, bins), schema)
        return numeric_df.withColumn("is_recent", lit(is_recent))

    def clip_share(column: str) -> Column:
        return when(col(column) < MIN_SHARE, MIN_SHARE).otherwise(col(column))

    combined_df = tag_population(baseline, 0).unionByName(tag_population(recent, 1))
    expected = clip_share("good_share")
    actual = clip_share("bad_share")
    psi = col("psi")
    status = (
        when(psi < 0.10, "Stable")
        .when(psi <= 0.25, "Moving")
        .when(psi > 0.25, "Shifted")
    )
    return (
        compute_bin_woe(combined_df, bins, "is_recent")
        .groupBy("feature")
        .agg(F.sum((actual - expected) * log(actual / expected)).alias("psi"))
        .withColumn("verdict", status)
    )
