"""Queries for train/test splitting, model fitting and scoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.errors import InsufficientTrainingDataError
from riskloom.functions.scores import predicted_class, score_band
from riskloom.operators import explaining, history, sampling, validation
from riskloom.operators.cleaning import open_loans
from riskloom.operators.credit_model import fit_credit_model
from riskloom.operators.frames import create_local_df
from riskloom.operators.logistic import count_patterns, fit_logistic
from riskloom.operators.scorecard import fit_scale
from riskloom.operators.woe import encode
from riskloom.plans import scoring
from riskloom.session import resolve_output_folder
from riskloom.sources.models import read_bins, read_scorecard, save_model
from riskloom.sources.stages import StageFolder
from riskloom.sources.tables import read_table

FIRST_TEST_YEAR = 2017


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each loan's side in a repeatable 70/30 split with equal default rates.

    The sizes are exact, and a loan's side does not depend on how the table is stored.
    """
    return sampling.stratified_split(
        _read_loans(spark, data_dir).select("loan_id", "bad_loan")
    )


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and default rate of the train and test sets."""
    return sampling.split_summary(stratified_split(spark, data_dir))


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coefficients refitted on all loans with the saved bins; empty if a class is missing.

    A higher WoE means lower risk, so a positive coefficient suggests a redundant feature.
    """
    bins = read_bins(spark, data_dir)
    columns = [feature_bins.encoded_column for feature_bins in bins]
    patterns = count_patterns(
        encode(_read_loans(spark, data_dir), bins), [*columns, "bad_loan"]
    )
    try:
        model = fit_logistic(patterns, columns)
        rows = [
            (feature_bins.feature, model.coefficients[feature_bins.encoded_column])
            for feature_bins in bins
        ]
        rows = [*sorted(rows, key=lambda row: row[1]), ("intercept", model.intercept)]
    except InsufficientTrainingDataError:
        rows = []
    return create_local_df(spark, rows, "feature string, coefficient double")


def build_scorecard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a model on the training set with the saved bins, and save every loan's score and tier.

    Scores range from 300 (highest risk) to 900 (lowest risk). Loans are saved with all columns to
    `scored`, and the model and its tier counts to `scorecard.json`.
    """
    output = StageFolder(spark, resolve_output_folder(spark, output_dir))
    scored_df = scoring.refit_scorecard(
        _read_loans(spark, data_dir), read_bins(spark, data_dir), output
    )
    return scored_df.select(
        "loan_id", "bad_loan", "split", "predicted_proba", "credit_score", "risk_tier"
    )


def origination_scorecard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score loans with a model trained without repayment features or test data.

    Imputation values, the outlier cap, bins, feature selection and coefficients are all fitted on
    the training set, so the test set estimates performance on new applications. The model is saved
    to `model.json`, and the selected features with their IV and coefficients to `coefficients`.
    """
    split_df = sampling.stratified_split(_read_loans(spark, data_dir))
    model = fit_credit_model(split_df.filter(col("split") == sampling.TRAIN))
    output = StageFolder(spark, resolve_output_folder(spark, output_dir))
    output.save("coefficients", model.coefficient_table(spark))
    save_model(spark, model, output.path("model.json"))
    scored_df = model.score(split_df)
    return scored_df.select(
        "loan_id", "bad_loan", "split", "predicted_proba", "credit_score"
    )


def train_then_score_open_loans(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on closed loans, save the model, and score open loans with the saved model.

    Reloading `model.json` verifies that the file alone is sufficient for later scoring.
    """
    raw_df = read_table(spark, data_dir, "raw_loans")
    output = StageFolder(spark, resolve_output_folder(spark, output_dir))
    scoring.train_origination_model(raw_df, output.path("model.json"))
    scored_df = scoring.score_open_loans(raw_df, output.path("model.json"), output)
    return scored_df.select("loan_id", "predicted_proba", "credit_score")


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's probability, predicted class, scores and tier from the saved scorecard."""
    scored_df = read_scorecard(spark, data_dir).score(_read_loans(spark, data_dir))
    prediction = predicted_class(col("predicted_proba")).alias("predicted_class")
    return scored_df.select(
        "loan_id",
        "predicted_proba",
        prediction,
        "raw_score",
        "credit_score",
        "risk_tier",
    )


def scorecard_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points and loan count for each bin of the saved scorecard."""
    return explaining.scorecard_points(
        _read_loans(spark, data_dir), read_scorecard(spark, data_dir)
    )


def decline_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three features by points lost for each loan the saved scorecard would decline.

    Lenders must disclose the main reasons for a decline to the applicant.
    """
    return explaining.decline_reasons(
        _read_loans(spark, data_dir), read_scorecard(spark, data_dir)
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each feature between booked loans and open loans.

    This needs no labels, so it gives a warning long before defaults are observed.
    """
    open_loans_df = open_loans(read_table(spark, data_dir, "raw_loans"))
    return validation.feature_drift(
        _read_loans(spark, data_dir), open_loans_df, read_bins(spark, data_dir)
    )


def scale_and_tier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert a batch of probabilities to scores, tiers and bands, scaled by the batch's range."""
    predictions_df = read_table(spark, data_dir, "model_predictions")
    band = score_band(col("credit_score")).alias("score_band")
    scored_df = fit_scale(predictions_df).apply(predictions_df)
    return scored_df.select("loan_id", "raw_score", "credit_score", "risk_tier", band)


def attach_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each loan to its latest score in the score history.

    Scores are ordered by scoring time, so a late-arriving row does not replace a newer one.
    """
    scores_df = read_table(spark, data_dir, "scored_results")
    return history.attach_scores(_read_loans(spark, data_dir), scores_df).select(
        "loan_id",
        "loan_amnt",
        "int_rate",
        "grade",
        "bad_loan",
        "times_scored",
        "score_id",
        "credit_score",
        "predicted_proba",
        "risk_tier",
    )


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return errors and AUC for the training set and the held-out test set.

    Much better performance on the training set indicates overfitting.
    """
    return validation.holdout_evaluation(_predict_train_and_test(spark, data_dir))


def holdout_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return precision, recall and F1 of the refitted model on the test set."""
    return validation.holdout_report(_predict_train_and_test(spark, data_dir))


def cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the variation in AUC and KS using five-fold cross-validation."""
    return validation.cross_validation(
        *_encode_with_saved_bins(_read_loans(spark, data_dir), data_dir)
    )


def out_of_time_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calibration and AUC per issue year for a model fitted on older loans.

    A random holdout covers the same years as the training set, so it cannot reveal model decay.
    """
    encoded_df, columns = _encode_with_saved_bins(
        _read_loans(spark, data_dir), data_dir
    )
    return validation.out_of_time_validation(encoded_df, columns, FIRST_TEST_YEAR)


def _predict_train_and_test(spark: SparkSession, data_dir: str) -> DataFrame:
    split_df = sampling.stratified_split(_read_loans(spark, data_dir))
    return validation.fit_and_predict(*_encode_with_saved_bins(split_df, data_dir))


def _encode_with_saved_bins(
    loans: DataFrame, data_dir: str
) -> tuple[DataFrame, list[str]]:
    bins = read_bins(loans.sparkSession, data_dir)
    return encode(loans, bins), [feature_bins.encoded_column for feature_bins in bins]


def _read_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    loans = read_table(spark, data_dir, "loan_applications")
    return loans.withColumn("bad_loan", col("bad_loan").cast("int"))
