"""Data profiling queries for the raw loans and their derived features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, when

from riskloom.functions.loans import is_closed
from riskloom.operators import correlation, features, profiling
from riskloom.operators.cleaning import closed_loans, fit_cleaning, modelling_columns
from riskloom.operators.frames import numeric_columns
from riskloom.operators.histograms import default_rate_by_band, histograms
from riskloom.operators.quantiles import approximate_percentiles
from riskloom.sources.tables import read_table

# Columns included in each exploratory query.
RAW_HISTOGRAM_COLUMNS = """
    loan_amnt int_rate annual_inc dti revol_util fico_range_low installment revol_bal
""".split()
DERIVED_HISTOGRAM_COLUMNS = (*features.DERIVED_FEATURES, "int_rate")
CATEGORY_COLUMNS = ("grade", "home_ownership", "verification_status", "term")
CORRELATED_COLUMNS = """
    loan_amnt funded_amnt installment annual_inc dti fico_range_low fico_range_high open_acc
    pub_rec revol_bal total_acc bad_loan
""".split()


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table's size, column names and first five rows."""
    raw_df = read_table(spark, data_dir, "raw_loans")
    return profiling.table_overview(
        raw_df, ["loan_id", "loan_status", "loan_amnt", "term"]
    )


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values per raw column and flag columns that are too sparse to use."""
    return profiling.missing_profile(read_table(spark, data_dir, "raw_loans"))


def status_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loans by status, for all loans and for closed loans only."""
    closed_condition = is_closed(col("loan_status"))
    scopes = when(closed_condition, lit(["all", "closed"])).otherwise(lit(["all"]))
    scoped_df = read_table(spark, data_dir, "raw_loans").withColumn(
        "scope", explode(scopes)
    )
    return profiling.value_counts(scoped_df, "loan_status", by=["scope"])


def coerce_numeric_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile failed string-to-number conversions, with and without percent signs."""
    raw_df = read_table(spark, data_dir, "raw_loans")
    return profiling.conversion_profile(raw_df, ["term", "int_rate", "emp_length"])


def approx_column_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each numeric column's quartiles and 99th percentile, within 0.1% rank error."""
    closed_df = _read_closed_loans(spark, data_dir)
    columns = numeric_columns(closed_df, without=["loan_id", "bad_loan"])
    return approximate_percentiles(closed_df, columns, [25, 50, 75, 99])


def raw_feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return histograms of eight raw columns for closed loans."""
    parsed_df = features.coerce_numbers(
        _read_closed_loans(spark, data_dir), RAW_HISTOGRAM_COLUMNS
    )
    return _histograms(parsed_df, RAW_HISTOGRAM_COLUMNS, 40)


def derived_feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return histograms of the engineered features."""
    closed_df = _read_closed_loans(spark, data_dir)
    cleaned_df = fit_cleaning(
        closed_df, features.source_columns(DERIVED_HISTOGRAM_COLUMNS)
    ).apply(closed_df)
    return _histograms(
        features.engineer(cleaned_df, caps={}), DERIVED_HISTOGRAM_COLUMNS, 40
    )


def dti_cap_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return histograms of debt-to-income before and after outlier capping."""
    closed_df = _read_closed_loans(spark, data_dir)
    imputed_df = fit_cleaning(closed_df, ["dti"], max_missing_share=1.0).apply(
        closed_df
    )
    comparison_df = imputed_df.selectExpr("dti AS before", "dti AS after")
    capped_df = features.cap_outliers(
        comparison_df, features.fit_caps(comparison_df, ["after"])
    )
    return _histograms(capped_df, capped_df.columns, 50).withColumnRenamed(
        "feature", "stage"
    )


def default_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default rate per grade, home ownership type, verification status and term."""
    return profiling.default_rate_by_category(
        _read_closed_loans(spark, data_dir), CATEGORY_COLUMNS
    )


def default_rate_by_bureau_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default rate in 15 equal bands of the bureau score."""
    loans = features.derive_features(
        _read_closed_loans(spark, data_dir), ["fico_midpoint"]
    )
    return default_rate_by_band(loans, "fico_midpoint")


def state_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default rate, median amount and income, and tail debt-to-income per state."""
    return profiling.risk_profile(_read_closed_loans(spark, data_dir), "addr_state")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise correlations of the main raw columns and the label."""
    return correlation.correlation_matrix(
        _read_closed_loans(spark, data_dir), CORRELATED_COLUMNS
    )


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation of each cleaned or engineered numeric column with the label."""
    loans = modelling_columns(_read_closed_loans(spark, data_dir))
    cleaned_df = fit_cleaning(loans).apply(loans)
    features_df = features.engineer(cleaned_df, features.fit_caps(cleaned_df))
    columns = numeric_columns(features_df, without=["loan_id", "bad_loan"])
    return correlation.target_correlation(features_df, columns)


def _read_closed_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return closed_loans(read_table(spark, data_dir, "raw_loans"))


def _histograms(loans: DataFrame, columns: Sequence[str], bins: int) -> DataFrame:
    return histograms(loans, {name: bins for name in columns if name in loans.columns})
