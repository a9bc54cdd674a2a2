"""Performance metrics for the champion model's predicted probabilities and scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when, year

from riskloom import policy
from riskloom.functions.scores import raw_score
from riskloom.operators import challenging, decisions, discrimination, validation
from riskloom.operators.histograms import histograms, with_density
from riskloom.operators.profiling import describe
from riskloom.plans.evaluation import evaluate
from riskloom.session import resolve_output_folder
from riskloom.sources.stages import StageFolder
from riskloom.sources.tables import read_table

SEGMENT_DIMENSIONS = ("grade", "home_ownership", "term", "issue_year")


def evaluate_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return KS, AUC, Gini and approval rate, and save the KS, ROC and decile tables.

    KS is evaluated at 200 thresholds to match the chart, so it can be slightly below `ks_exact`.
    """
    return evaluate(
        _read_scored_loans(spark, data_dir),
        StageFolder(spark, resolve_output_folder(spark, output_dir)),
    )


def ks_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Kolmogorov-Smirnov statistic and its threshold over all distinct probabilities."""
    metrics_df = discrimination.ranking_metrics(
        discrimination.table_curve(_read_scored_loans(spark, data_dir))
    )
    return metrics_df.selectExpr(
        "loans - defaults AS goods", "defaults AS bads", "ks", "threshold"
    )


def ks_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each class's cumulative distribution at 200 thresholds, flagging the maximum gap."""
    return discrimination.ks_curve(_read_scored_loans(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ROC curve over all distinct probabilities, dropping redundant points."""
    return discrimination.roc_curve(
        discrimination.table_curve(_read_scored_loans(spark, data_dir))
    )


def metric_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return KS, Gini and AUC, each rated from 'Poor' to 'Excellent'."""
    scored_df = _read_scored_loans(spark, data_dir)
    curve_df = discrimination.table_curve(scored_df)
    ks_df = discrimination.ks_curve(scored_df)
    return discrimination.grade_metrics(
        discrimination.headline_metrics(curve_df, ks_df)
    )


def approx_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate AUC, Gini and KS from binned counts, with AUC and KS accurate to within 0.001.

    This avoids sorting the probabilities, so it suits frequent checks on very large tables.
    """
    return discrimination.approximate_ranking_metrics(
        _read_scored_loans(spark, data_dir)
    )


def decile_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bad rate and cumulative capture rate per decile, highest scores first.

    If the score ranks risk well, the bad rate increases monotonically across deciles.
    """
    return decisions.decile_table(_read_scored_loans(spark, data_dir))


def cutoff_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trade-off between approvals and defaults at score cutoffs from 500 to 840."""
    return decisions.cutoff_sweep(_read_scored_loans(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix of actual versus predicted classes."""
    return decisions.confusion_matrix(
        decisions.confusion_counts(_read_scored_loans(spark, data_dir))
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return precision, recall and F1 per class, plus accuracy and averages."""
    return decisions.classification_report(
        decisions.confusion_counts(_read_scored_loans(spark, data_dir))
    )


def score_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return score density histograms for good loans, bad loans and all loans."""
    score = col("credit_score")
    label = col("bad_loan")
    bins = {policy.GOOD_STATUS: 50, policy.BAD_STATUS: 50, "All": 60}
    populations = (when(label == 0, score), when(label == 1, score), score)
    counts_df = histograms(
        _read_scored_loans(spark, data_dir).select(*populations).toDF(*bins), bins
    )
    return with_density(counts_df).withColumnRenamed("feature", "population")


def describe_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics, with exact quartiles, for scores, probabilities and labels."""
    scored_df = _read_scored_loans(spark, data_dir).withColumn(
        "raw_score", raw_score(col("predicted_proba"))
    )
    return describe(
        scored_df, ["credit_score", "predicted_proba", "bad_loan", "raw_score"]
    )


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed and predicted default rates in ten groups, from lowest to highest risk."""
    return validation.calibration_table(_read_scored_loans(spark, data_dir))


def metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return AUC, Gini and KS per grade, home ownership type, term and issue year.

    Strong overall metrics can hide a segment where the model is barely better than random.
    """
    scored_df = _read_scored_loans(spark, data_dir).withColumn(
        "issue_year", year("issue_d")
    )
    return validation.metrics_by_segment(scored_df, SEGMENT_DIMENSIONS)


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the champion and challenger models on the loans scored by both."""
    return challenging.compare_models(_read_paired_predictions(spark, data_dir))


def swap_set_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the loans whose decision changes under the challenger at the same approval rate."""
    return challenging.swap_sets(_read_paired_predictions(spark, data_dir))


def _read_paired_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    predictions_df = read_table(spark, data_dir, "model_predictions")
    return challenging.paired_predictions(
        _read_scored_loans(spark, data_dir), predictions_df
    )


def _read_scored_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scored_loans")
