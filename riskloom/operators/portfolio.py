"""Dashboard reports over scored loans.

Each report is a single scan with map-side aggregation. Shares and ranks are then computed over the
aggregated rows. Metrics are rounded half to even, and rows with a null grouping key are excluded
unless a report says otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    grouping_id,
    least,
    lit,
    rint,
    try_divide,
    when,
    zeroifnull,
)

from riskloom import policy
from riskloom.functions.loans import income_band
from riskloom.functions.numbers import (
    nan_to_null,
    percent,
    ratio_or_zero,
    round_half_even,
)
from riskloom.functions.outcomes import approved_count, loans_and_defaults
from riskloom.functions.scores import risk_tier, score_band, tier_name, tier_number
from riskloom.operators.frames import (
    create_local_df,
    rank_categories,
    window_total,
    fill_missing_counts,
)
from riskloom.operators.sampling import exact_sample

SLICERS = ("risk_tier", "grade", "home_ownership", "term")

SAMPLE_SIZE = 50_000

# Optional columns whose means are reported, mapped to their decimal places in the KPI summary.
MEAN_DECIMALS = {"loan_amnt": 0, "int_rate": 2}

# Loan columns shown in the detail views.
SAMPLE_COLUMNS = tuple("""
    loan_id loan_amnt funded_amnt term int_rate installment grade emp_length home_ownership
    annual_inc verification_status dti delinq_2yrs revol_bal revol_util total_acc bad_loan
    predicted_proba credit_score
    """.split())


def aggregate_by_score(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Pre-aggregate loans, defaults and the sums and counts for means by score and `by` columns.

    The result stays small regardless of input size. `kpi_summary`, `risk_tier_summary`,
    `score_distribution` and the grade and ownership analyses accept it in place of the loans, so
    they can share a single scan.
    """
    if "cell_loans" in scored.columns:
        return scored
    measures = {
        name: nan_to_null(name) for name in MEAN_DECIMALS if name in scored.columns
    }
    loans, defaults = loans_and_defaults()
    return scored.groupBy("credit_score", *by).agg(
        loans.alias("cell_loans"),
        defaults.alias("cell_defaults"),
        *(F.sum(value).alias(f"{name}_sum") for name, value in measures.items()),
        *(count(value).alias(f"{name}_count") for name, value in measures.items()),
    )


def kpi_summary(scored: DataFrame, cutoff: int = policy.APPROVAL_CUTOFF) -> DataFrame:
    """Compute the portfolio KPIs. The mean of a missing amount or rate column is reported as 0.

    There are only a few hundred distinct scores, so the exact median comes from per-score counts.
    """
    aggregated = aggregate_by_score(scored)
    partial_agg_cols = [
        name for name in aggregated.columns if name.endswith(("_sum", "_count"))
    ]
    per_score = aggregated.groupBy("credit_score").agg(
        *_cell_totals(), *(F.sum(name).alias(name) for name in partial_agg_cols)
    )
    cum_loans = F.sum("loans").over(Window.orderBy("credit_score"))
    per_score = per_score.withColumn(
        "past_middle", 2 * cum_loans - window_total("loans")
    )

    def rounded_mean(name: str) -> Column:
        if f"{name}_sum" not in partial_agg_cols:
            return lit(0.0)
        return round_half_even(_optional_mean(aggregated, name), MEAN_DECIMALS[name])

    loans = F.sum("loans")
    score = col("credit_score")
    approved = F.sum(when(score >= cutoff, col("loans")).otherwise(0))
    lower_median = F.min(when(col("past_middle") >= 0, score))
    upper_median = F.min(when(col("past_middle") > 0, score))
    return per_score.agg(
        zeroifnull(loans).alias("loans"),
        zeroifnull(F.sum("defaults")).alias("defaults"),
        round_half_even(percent(F.sum("defaults"), loans), 2).alias("default_rate_pct"),
        round_half_even(F.sum(score * col("loans")) / loans, 1).alias("avg_score"),
        ((lower_median + upper_median) / 2).alias("median_score"),
        round_half_even(percent(approved, loans), 1).alias("approval_rate_pct"),
        *(rounded_mean(name).alias(f"avg_{name}") for name in MEAN_DECIMALS),
    )


def risk_tier_summary(scored: DataFrame) -> DataFrame:
    """Summarise volume, defaults, scores and amounts per non-empty tier, lowest risk first."""
    aggregated = aggregate_by_score(scored)
    tier_stats = aggregated.groupBy(
        tier_number(col("credit_score")).alias("tier_no")
    ).agg(
        *_cell_totals(),
        _rounded_mean_score(),
        F.min("credit_score").alias("min_score"),
        F.max("credit_score").alias("max_score"),
        _optional_mean(aggregated, "loan_amnt"),
    )
    tier_label = tier_name(col("tier_no")).alias("risk_tier")
    share = _share_pct(window_total("loans"))
    return tier_stats.select(tier_label, "*", _default_rate_pct(), share).orderBy(
        "tier_no"
    )


def tier_outcomes(scored: DataFrame) -> DataFrame:
    """Count good and bad loans per tier, including empty tiers."""
    counts = scored.groupBy(tier_number(col("credit_score")).alias("tier_no")).agg(
        *loans_and_defaults(), F.sum("credit_score").alias("score_sum")
    )
    tier_rows = enumerate((tier.name for tier in policy.RISK_TIERS), start=1)
    tiers = create_local_df(
        scored.sparkSession, tier_rows, "tier_no int, risk_tier string"
    )
    return (
        fill_missing_counts(tiers, counts, ["tier_no"])
        .select(
            "risk_tier",
            "tier_no",
            "loans",
            (col("loans") - col("defaults")).alias("goods"),
            "defaults",
            (ratio_or_zero("loans", window_total("loans")) * 100).alias("share_pct"),
            _default_rate_pct(),
            rint(try_divide("score_sum", "loans")).cast("int").alias("avg_score"),
        )
        .orderBy("tier_no")
    )


def score_distribution(
    scored: DataFrame, width: int = 20, include_max: bool = False
) -> DataFrame:
    """Count loans and defaults per score range, such as '300-319'.

    The last range excludes the maximum score unless `include_max` is set.
    """
    score = col("credit_score")
    start = col("start")
    upper_bound = policy.MAX_SCORE if include_max else policy.MAX_SCORE - 1
    offset = least(score, lit(policy.MAX_SCORE - 1)) - policy.MIN_SCORE
    end = when(start + width < policy.MAX_SCORE, start + width - 1).otherwise(
        upper_bound
    )
    return (
        aggregate_by_score(scored)
        .filter(score.between(policy.MIN_SCORE, upper_bound))
        .groupBy((policy.MIN_SCORE + offset - offset % width).alias("start"))
        .agg(*_cell_totals())
        .orderBy("start")
        .select(
            concat_ws("-", start, end).alias("score_range"),
            "loans",
            "defaults",
            _default_rate_pct(),
        )
    )


def score_band_default_rate(scored: DataFrame) -> DataFrame:
    """Compute the observed and predicted default rates per score band."""
    band = score_band(col("credit_score"), open_ended=True)
    return (
        scored.groupBy(band.alias("score_band"))
        .agg(
            *loans_and_defaults(),
            avg(policy.LABEL).alias("default_rate"),
            avg("predicted_proba").alias("avg_proba"),
        )
        .orderBy("score_band")
    )


def grade_analysis(scored: DataFrame) -> DataFrame:
    """Summarise defaults, scores, interest rates and amounts per loan grade."""
    aggregated = aggregate_by_score(scored, ["grade"])
    return (
        aggregated.filter(col("grade").isNotNull())
        .groupBy("grade")
        .agg(
            *_cell_totals(),
            _rounded_mean_score(),
            _optional_mean(aggregated, "int_rate"),
            _optional_mean(aggregated, "loan_amnt"),
        )
        .select("*", _default_rate_pct())
        .orderBy("grade")
    )


def home_ownership_analysis(scored: DataFrame) -> DataFrame:
    """Summarise volume, defaults and scores per home ownership category, largest first."""
    ownership_stats = (
        aggregate_by_score(scored, ["home_ownership"])
        .filter(col("home_ownership").isNotNull())
        .groupBy("home_ownership")
        .agg(*_cell_totals(), _rounded_mean_score())
    )
    return (
        rank_categories(ownership_stats, "loans", total="all_loans")
        .select(
            *ownership_stats.columns,
            _default_rate_pct(),
            _share_pct("all_loans"),
            "sort_rank",
        )
        .orderBy("sort_rank", "home_ownership")
    )


def segment_risk(scored: DataFrame, cutoff: int = policy.APPROVAL_CUTOFF) -> DataFrame:
    """Compute risk metrics by ownership, employment length and income band, keeping null groups."""
    band = income_band(col("annual_inc")).alias("income_band")
    return scored.groupBy("home_ownership", "emp_length", band).agg(
        *loans_and_defaults(),
        avg(policy.LABEL).alias("default_rate"),
        avg((col("credit_score") >= cutoff).cast("int")).alias("approval_rate"),
        avg("credit_score").alias("avg_score"),
    )


def sliced_measures(
    scored: DataFrame,
    slicers: Sequence[str] = SLICERS,
    cutoff: int = policy.APPROVAL_CUTOFF,
) -> DataFrame:
    """Compute the dashboard measures for every combination of slicers, keeping null groups.

    `unfiltered` is the grouping ID, with one bit per slicer and the first slicer most significant.
    It distinguishes an unfiltered slicer from one filtered to null. The cube runs on rows
    pre-aggregated to the finest grain rather than on individual loans.
    """
    aggregated = (
        scored.withColumn("risk_tier", risk_tier(col("credit_score")))
        .groupBy(*slicers)
        .agg(
            *loans_and_defaults(),
            approved_count(cutoff),
            F.sum("credit_score").alias("score_sum"),
            F.sum("predicted_proba").alias("proba_sum"),
        )
    )
    # Add a zero-count row so that the grand total row exists even when the input is empty.
    zero_row = scored.sparkSession.sql(
        "SELECT 0L AS loans, 0L AS defaults, 0L AS approved"
    )
    sums = [
        F.sum(name).alias(name) for name in aggregated.columns if name not in slicers
    ]
    return (
        aggregated.unionByName(zero_row, allowMissingColumns=True)
        .cube(*slicers)
        .agg(grouping_id().cast("int").alias("unfiltered"), *sums)
        .filter((col("loans") > 0) | (col("unfiltered") == 2 ** len(slicers) - 1))
        .select(
            "unfiltered",
            *slicers,
            "loans",
            "defaults",
            "approved",
            ratio_or_zero("defaults", "loans").alias("default_rate"),
            ratio_or_zero("approved", "loans").alias("approval_rate"),
            try_divide("score_sum", "loans").alias("avg_score"),
            try_divide("proba_sum", "loans").alias("avg_proba"),
        )
    )


def scored_sample(
    scored: DataFrame, size: int = SAMPLE_SIZE, seed: int = policy.SEED
) -> DataFrame:
    """Return a reproducible random sample of loans with the columns shown in the detail views."""
    columns = [name for name in SAMPLE_COLUMNS if name in scored.columns]
    score = col("credit_score")
    key_cols = [
        name
        for name in (policy.KEY, policy.LABEL, "predicted_proba")
        if name in columns
    ]
    return exact_sample(scored.select(*columns), size, key_cols, seed).withColumns(
        {"risk_tier": risk_tier(score), "score_band": score_band(score)}
    )


def _cell_totals() -> list[Column]:
    return [F.sum(f"cell_{name}").alias(name) for name in ("loans", "defaults")]


def _rounded_mean_score() -> Column:
    score = col("credit_score")
    loans = col("cell_loans")
    mean = try_divide(F.sum(score * loans), F.sum(when(score.isNotNull(), loans)))
    return rint(mean).alias("avg_score")


def _optional_mean(aggregated: DataFrame, name: str) -> Column:
    """Return the mean of an optional column, ignoring null and NaN, or null if it is absent."""
    if f"{name}_sum" not in aggregated.columns:
        return lit(None).cast("double").alias(f"avg_{name}")
    return try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(f"avg_{name}")


def _default_rate_pct() -> Column:
    return round_half_even(percent("defaults", "loans"), 2).alias("default_rate_pct")


def _share_pct(total_loans: Column | str) -> Column:
    return round_half_even(percent("loans", total_loans), 1).alias("share_pct")
