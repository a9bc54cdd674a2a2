"""Queries that run the training pipeline, end to end or by stage, and report on its model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.operators.bins import feature_rows
from riskloom.operators.cleaning import closed_loans, fit_cleaning
from riskloom.operators.frames import conform_to_schema
from riskloom.plans import model_reports
from riskloom.plans.intake import clean_delivery
from riskloom.plans.training import TrainingRun
from riskloom.schemas import CLEANED_LOAN, ENGINEERED_FEATURES
from riskloom.session import resolve_output_folder
from riskloom.sources.tables import read_table, table_path


def train_score_evaluate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on the raw loans, save the scores, diagnostics and model, and return a summary.

    The single summary row covers the train and test sets combined. Candidate features include
    repayment data (target leakage), so the metrics measure discrimination on closed loans and
    overstate performance on new applications.
    """
    run = TrainingRun(spark, resolve_output_folder(spark, output_dir))
    return run.run(table_path(data_dir, "raw_loans"))


def train_from_delivered_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full training pipeline on the delivered CSV files instead of the raw table."""
    run = TrainingRun(spark, resolve_output_folder(spark, output_dir))
    clean_delivery(read_table(spark, data_dir, "loan_csv_lines"), run)
    return run.resume()


def clean_loans(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label, impute and save the closed loans. Dropped columns are returned as null.

    Only closed loans have a known outcome, so they alone determine which columns are too sparse
    and the imputation values for the rest.
    """
    run = _run_cleaning_stage(spark, data_dir, output_dir)
    return conform_to_schema(run.table("cleaned"), CLEANED_LOAN)


def fit_cleaning_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw column's imputation value and whether cleaning would drop it.

    New loans must be imputed with these values rather than per-batch statistics, or a loan's score
    would depend on the other loans in its batch.
    """
    raw_df = read_table(spark, data_dir, "raw_loans")
    columns = raw_df.drop("loan_id", "exported_at").columns
    return fit_cleaning(closed_loans(raw_df), columns).to_table(spark)


def engineer_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the features stage, and return the parsed, capped and derived columns.

    The cleaned stage is saved first, and the features are computed from that saved table.
    """
    return conform_to_schema(
        _run_cleaning_stage(spark, data_dir, output_dir).engineer(), ENGINEERED_FEATURES
    )


def woe_encode_and_select(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the WoE stage, and return each binned feature with its IV and whether it was selected.

    Weight of Evidence encoding makes each feature linear in the log-odds of default. To avoid
    overfitting, every bin contains both classes and at least 5% of the values. The two upstream
    stages are saved first.
    """
    run = _run_cleaning_stage(spark, data_dir, output_dir)
    run.engineer()
    is_selected = (col("iv") > run.settings.iv_floor).alias("kept")
    binned_df = feature_rows(spark, run.encode())
    return binned_df.select("feature", "non_null", "cuts", "woes", "iv", is_selected)


def trained_binning_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the range, counts, WoE and IV of each bin a run fitted, with features ranked by IV.

    Features that failed the IV threshold are included to show what the model excludes.
    """
    return model_reports.binning_table(
        _ensure_run_stage(spark, data_dir, output_dir, "woe")
    )


def trained_woe_correlation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return correlations between a run's selected WoE features to identify redundant ones."""
    return model_reports.woe_correlation(
        _ensure_run_stage(spark, data_dir, output_dir, "woe")
    )


def trained_model_holdout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return errors, precision, recall, F1 and AUC of a run's model on that run's test set."""
    return model_reports.holdout_report(
        _ensure_run_stage(spark, data_dir, output_dir, "scored")
    )


def iv_floor_sweep(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare models at four IV thresholds, with and without repayment features, on one test set.

    The gap between the two variants is the performance attributable to target leakage.
    """
    return model_reports.iv_floor_sweep(
        _ensure_run_stage(spark, data_dir, output_dir, "scored")
    )


def export_trained_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export a run's bins, coefficients and score range as scorecard tables.

    The tables are written to the run's folder as `scorecard_bins` and `scorecard_params`, and can
    be used by any job that reads a saved scorecard.
    """
    folder = resolve_output_folder(spark, output_dir)
    return model_reports.export_scorecard(
        _ensure_run_stage(spark, data_dir, folder, "scored"), folder
    )


def _ensure_run_stage(
    spark: SparkSession, data_dir: str, output_dir: str | None, stage: str
) -> TrainingRun:
    """Return the run in `output_dir` after running it through `stage`, skipping finished stages."""
    run = TrainingRun(spark, resolve_output_folder(spark, output_dir))
    if not run.finished_stages():
        run.clean(read_table(spark, data_dir, "raw_loans"))
    run.complete_stages(stage)
    return run


def _run_cleaning_stage(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> TrainingRun:
    run = TrainingRun(spark, resolve_output_folder(spark, output_dir))
    run.clean(read_table(spark, data_dir, "raw_loans"))
    return run
