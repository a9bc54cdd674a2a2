"""Analyses of the typed loan and score tables.

These follow SQL conventions: nulls form their own group, and rates are decimals rounded half up
from the exact quotient.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, row_number

from riskloom import policy
from riskloom.functions.loans import (
    income_band,
    ledger_income_band,
    month_label,
    month_start,
)
from riskloom.functions.numbers import exact_quotient
from riskloom.functions.outcomes import loans_and_defaults
from riskloom.functions.scores import tier_name, tier_number
from riskloom.operators.frames import rank_categories, window_total


def default_rate_pct() -> Column:
    """Return `defaults` as a percentage of `total_loans`, rounded to 2 decimal places."""
    rate = exact_quotient(col("defaults") * 100, col("total_loans"), places=2)
    return rate.alias("default_rate_pct")


def default_by_income_band(loans: DataFrame, contiguous: bool = False) -> DataFrame:
    """Compute the default rate per income band, ordered by each band's minimum income.

    Incomes that match no ledger band fall into the top band. Set `contiguous` to close those gaps.
    """
    band = (income_band if contiguous else ledger_income_band)(col("annual_inc"))
    income_window = Window.orderBy(asc_nulls_last("lowest"))
    return (
        _default_rates(
            loans, band.alias("income_band"), F.min("annual_inc").alias("lowest")
        )
        .withColumn("sort_rank", row_number().over(income_window))
        .drop("lowest")
        .orderBy("sort_rank")
    )


def default_by_purpose(loans: DataFrame) -> DataFrame:
    """Compute the loan count and default rate per purpose, ordered by descending loan count."""
    purpose_rates = _default_rates(loans, col("purpose"))
    return rank_categories(purpose_rates, "total_loans").orderBy("sort_rank", "purpose")


def monthly_default_trend(loans: DataFrame) -> DataFrame:
    """Compute the default rate per issue month, excluding loans with a null issue date."""
    dated_loans = loans.filter(col("issue_d").isNotNull())
    return (
        _default_rates(dated_loans, month_start("issue_d").alias("issue_month"))
        .orderBy("issue_month")
        .withColumn("issue_month", month_label("issue_month"))
    )


def score_by_employment(scores: DataFrame, loans: DataFrame) -> DataFrame:
    """Compute the mean score and default probability per employment length over all stored scores.

    Scores are pre-aggregated per loan so that loans with long histories do not skew the join.
    """
    per_loan = scores.groupBy(policy.KEY).agg(
        count("*").alias("scores"),
        F.sum("credit_score").alias("score_sum"),
        F.sum("predicted_proba").alias("proba_sum"),
    )
    score_count = F.sum("scores")
    mean_score = exact_quotient(F.sum("score_sum"), score_count, places=1)
    mean_proba_pct = exact_quotient(F.sum("proba_sum") * 100, score_count, places=2)
    employment_stats = (
        per_loan.join(loans.select(policy.KEY, "emp_length"), policy.KEY)
        .groupBy("emp_length")
        .agg(
            score_count.alias("total_loans"),
            mean_score.alias("avg_credit_score"),
            mean_proba_pct.alias("avg_default_prob_pct"),
        )
    )
    return rank_categories(employment_stats, "avg_credit_score").orderBy(
        "sort_rank", "emp_length"
    )


def tier_concentration(scores: DataFrame) -> DataFrame:
    """Compute each tier's share of all stored scores, ordered from lowest to highest risk."""
    share = exact_quotient(
        col("tier_count") * 100, window_total("tier_count"), places=2
    )
    return (
        scores.groupBy(tier_number(col("credit_score")).alias("tier_no"))
        .agg(count("*").alias("tier_count"))
        .select(
            tier_name(col("tier_no")).alias("risk_tier"),
            "tier_count",
            share.alias("pct_of_total"),
            row_number().over(Window.orderBy("tier_no")).alias("sort_rank"),
        )
        .orderBy("sort_rank")
    )


def _default_rates(
    loans: DataFrame, group_col: Column, *extra_aggs: Column
) -> DataFrame:
    counts = loans.groupBy(group_col).agg(*loans_and_defaults(), *extra_aggs)
    return counts.withColumnRenamed("loans", "total_loans").select(
        "*", default_rate_pct()
    )
