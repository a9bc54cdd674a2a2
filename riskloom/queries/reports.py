"""Portfolio reports for the dashboard, and analyses of the loan table and the score history."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.errors import MissingInputError
from riskloom.operators import history, ledger, portfolio
from riskloom.operators.woe import feature_iv
from riskloom.plans.dashboard import publish_dashboard
from riskloom.session import resolve_output_folder
from riskloom.sources.models import read_bins
from riskloom.sources.tables import read_table


def publish_dashboard_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the eight dashboard datasets as CSV, and list them with their sizes.

    This lets the dashboard import a few small files instead of the full loan data. The feature
    importance dataset is skipped if the loan table or the saved bins are missing.
    """
    scored_df = read_table(spark, data_dir, "scored_loans")
    try:
        loans = read_table(spark, data_dir, "loan_applications")
        iv_summary = feature_iv(loans, read_bins(spark, data_dir))
    except MissingInputError:
        iv_summary = None
    return publish_dashboard(
        scored_df, iv_summary, resolve_output_folder(spark, output_dir)
    )


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs of the scored portfolio."""
    return portfolio.kpi_summary(read_table(spark, data_dir, "scored_loans"))


def risk_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate loan counts, defaults, scores and amounts by risk tier."""
    return portfolio.risk_tier_summary(read_table(spark, data_dir, "scored_loans"))


def tier_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count good and bad loans in all five tiers, including empty tiers."""
    return portfolio.tier_outcomes(read_table(spark, data_dir, "scored_loans"))


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loans and defaults in 20-point score bins."""
    return portfolio.score_distribution(read_table(spark, data_dir, "scored_loans"))


def score_band_default_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed and predicted default rates per score band."""
    return portfolio.score_band_default_rate(
        read_table(spark, data_dir, "scored_loans")
    )


def grade_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate defaults, scores, rates and amounts by loan grade."""
    return portfolio.grade_analysis(read_table(spark, data_dir, "scored_loans"))


def home_ownership_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate loan counts, defaults and scores by home ownership type."""
    return portfolio.home_ownership_analysis(
        read_table(spark, data_dir, "scored_loans")
    )


def segment_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return risk metrics per combination of home ownership, employment and income band."""
    return portfolio.segment_risk(read_table(spark, data_dir, "scored_loans"))


def sliced_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's measures for every combination of its four filters."""
    return portfolio.sliced_measures(read_table(spark, data_dir, "scored_loans"))


def scored_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 50,000 scored loans."""
    return portfolio.scored_sample(read_table(spark, data_dir, "scored_loans"))


def default_by_income_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default rate per income band.

    To match the ledger report, missing incomes and those between two bands count as '100k+'.
    """
    return ledger.default_by_income_band(
        read_table(spark, data_dir, "loan_applications")
    )


def default_by_purpose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the volume and default rate per loan purpose."""
    return ledger.default_by_purpose(read_table(spark, data_dir, "loan_applications"))


def monthly_default_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default rate per issue month."""
    return ledger.monthly_default_trend(
        read_table(spark, data_dir, "loan_applications")
    )


def score_by_employment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean stored score and probability by employment length."""
    scores_df = read_table(spark, data_dir, "scored_results")
    return ledger.score_by_employment(
        scores_df, read_table(spark, data_dir, "loan_applications")
    )


def tier_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each risk tier's share of the score history."""
    return ledger.tier_concentration(read_table(spark, data_dir, "scored_results"))


def tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise tier transitions between the first and latest scores of rescored loans."""
    return history.tier_migration(read_table(spark, data_dir, "scored_results"))


def score_stability_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly drift in the tier distribution relative to the evaluated portfolio.

    By convention, a Population Stability Index (`psi`) above 0.25 warrants a model review.
    """
    scores_df = read_table(spark, data_dir, "scored_results")
    return history.score_stability(
        scores_df, read_table(spark, data_dir, "scored_loans")
    )
