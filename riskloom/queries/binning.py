"""Queries that bin the loan table's columns and evaluate the saved scorecard's bins against it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, year

from riskloom.operators import merging, prebinning, selection, woe
from riskloom.operators.bins import FeatureBins, bin_rows, feature_rows
from riskloom.operators.correlation import correlation_matrix
from riskloom.operators.frames import numeric_columns
from riskloom.sources.models import read_bins
from riskloom.sources.tables import read_table

CATEGORICAL_FEATURES = (
    "grade",
    "emp_length",
    "home_ownership",
    "verification_status",
    "purpose",
)


def variance_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify candidate features that cannot be binned because they are missing or constant."""
    return selection.variance_screen(read_table(spark, data_dir, "loan_applications"))


def quantile_prebins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count good and bad loans in up to 20 exact equal-frequency bins per numeric column."""
    prebins = prebinning.quantile_prebins(*_read_loans_and_features(spark, data_dir))
    return bin_rows(spark, prebins, missing=True).drop("woe", "iv_term")


def approx_prebins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen numeric columns cheaply using approximate quantile bins with exact counts and IV."""
    prebins = prebinning.quantile_prebins(
        *_read_loans_and_features(spark, data_dir), tolerance=0.002
    )
    return feature_rows(spark, prebins).selectExpr(
        "feature", "non_null AS n", "cuts", "goods", "bads", "binned_iv AS iv"
    )


def tree_prebins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count good and bad loans in the leaves of a decision tree fitted to each numeric column.

    Unlike quantile binning, a tree splits where the default rate changes. Each leaf holds at least
    5% of the values.
    """
    prebins = prebinning.tree_prebins(*_read_loans_and_features(spark, data_dir))
    return bin_rows(spark, prebins).drop("woe", "iv_term")


def optimal_monotone_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the highest-IV binning with a monotonic default rate for each column.

    A monotonic trend can be explained to an applicant and is less likely to be noise.
    """
    prebins = prebinning.quantile_prebins(*_read_loans_and_features(spark, data_dir))
    return bin_rows(
        spark,
        filter(None, (merging.find_optimal_merge(b, "monotone") for b in prebins)),
    )


def auto_trend_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each column's tree prebins optimally, allowing one peak or valley if IV justifies it."""
    binned = selection.fit_bins(
        *_read_loans_and_features(spark, data_dir), prebins="tree"
    )
    return bin_rows(spark, binned, missing=True)


def bin_trend_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each column's best IV for ascending, descending, peak and valley default rate trends.

    A clearly higher peak or valley IV means monotonic binning would lose predictive power.
    """
    prebins = prebinning.quantile_prebins(*_read_loans_and_features(spark, data_dir))
    return merging.compare_trends(spark, prebins)


def iv_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank and label columns by the IV of their optimal monotonic bins.

    A 'Suspicious' label usually indicates target leakage from events after origination.
    """
    prebins = prebinning.quantile_prebins(*_read_loans_and_features(spark, data_dir))
    return selection.iv_ranking(spark, selection.merge_prebins(prebins, "monotone"))


def category_woe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute WoE and IV for each value of the categorical columns."""
    return woe.category_woe(
        read_table(spark, data_dir, "loan_applications"), CATEGORICAL_FEATURES
    )


def binning_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and WoE for each saved bin on the current loan table.

    Comparing the result with the stored WoE shows whether the portfolio has drifted.
    """
    return woe.binning_table(*_read_loans_and_bins(spark, data_dir)).drop("lo", "hi")


def top_feature_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the WoE profile of the saved scorecard's top three features by IV."""
    return woe.top_feature_bins(*_read_loans_and_bins(spark, data_dir))


def iv_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved scorecard's features that pass the IV threshold, by descending IV."""
    return woe.feature_importance(
        woe.feature_iv(*_read_loans_and_bins(spark, data_dir))
    )


def iv_by_issue_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved scorecard feature's IV by issue year to check its stability."""
    loans, bins = _read_loans_and_bins(spark, data_dir)
    dated = loans.filter(col("issue_d").isNotNull()).withColumn(
        "issue_year", year("issue_d")
    )
    return woe.iv_by_group(dated, bins, ["issue_year"])


def woe_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """WoE-encode every loan using the saved bins."""
    loans, bins = _read_loans_and_bins(spark, data_dir)
    woe_cols = [b.encoded_column for b in bins]
    return woe.encode(loans, bins).select(
        "loan_id", *woe_cols, col("bad_loan").cast("int")
    )


def woe_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between the WoE-encoded features to identify redundant ones."""
    loans, bins = _read_loans_and_bins(spark, data_dir)
    features = [b.feature for b in bins]
    encoded = (
        woe.encode(loans, bins)
        .select(*(b.encoded_column for b in bins))
        .toDF(*features)
    )
    return correlation_matrix(encoded, features).selectExpr(
        "column_a AS feature_a", "column_b AS feature_b", "correlation"
    )


def _read_loans_and_features(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[str]]:
    loans = read_table(spark, data_dir, "loan_applications")
    return loans, numeric_columns(loans, without=["loan_id", "bad_loan"])


def _read_loans_and_bins(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Sequence[FeatureBins]]:
    return read_table(spark, data_dir, "loan_applications"), read_bins(spark, data_dir)
