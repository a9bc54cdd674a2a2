"""Decision analysis for scored loans: deciles, approval cutoffs and classification metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, stack, when

from riskloom import policy
from riskloom.functions.numbers import percent, ratio_or_zero, round_half_even
from riskloom.functions.outcomes import approved_count, count_loans, loans_and_defaults
from riskloom.functions.scores import predicted_class
from riskloom.operators.frames import create_local_df, window_total, fill_missing_counts
from riskloom.operators.ordering import running_totals
from riskloom.operators.quantiles import Distributions

SWEEP_CUTOFFS = range(500, 841, 20)


def decile_table(
    scored: DataFrame, key: str = policy.KEY, label: str = policy.LABEL
) -> DataFrame:
    """Return the bad rate and cumulative capture rate per score decile, highest scores first.

    The loan at zero-based position `i` of `n`, with ties broken by `key`, is in decile
    `max(1, ceil(10 i / (n - 1)))`. Tie-breaking only matters for the nine scores on decile
    boundaries, so every other score is aggregated to one run per label before ranking.
    """
    score = col("credit_score")
    distributions = Distributions(scored, ["credit_score"], resolution=1024)
    n_loans = distributions["credit_score"].count
    max_position = max(n_loans - 1, 0)
    boundary_ranks = (
        [n_loans - decile * max_position // 10 for decile in range(1, 10)]
        if n_loans
        else []
    )
    boundary_scores = distributions.locate({"credit_score": boundary_ranks})[
        "credit_score"
    ]["lo"].tolist()

    runs_df = (
        scored.filter(score.isNotNull())
        .groupBy(
            (-score).alias("rank_key"),
            when(score.isin(boundary_scores), col(key)).alias("tie_key"),
            col(label).alias("bad"),
        )
        .agg(count("*").alias("n"))
    )

    def build_decile_sql(position: str) -> str:
        return f"greatest(1, (10 * ({position}) + {max_position} - 1) div {max(max_position, 1)})"

    # A run covers positions `cum_n - n` to `cum_n - 1` and is split across the deciles it overlaps.
    decile_start = f"IF(decile = 1, 0, (decile - 1) * {max_position} div 10 + 1)"
    decile_stop = f"decile * {max_position} div 10 + 1"
    split_runs_df = (
        running_totals(runs_df, ["rank_key", "tie_key", "bad"], ["n"])
        .selectExpr(
            "*",
            f"explode(sequence({build_decile_sql('cum_n - n')}, {build_decile_sql('cum_n - 1')})) AS decile",
        )
        .selectExpr(
            "int(decile) AS decile",
            "-rank_key AS score",
            "bad",
            f"least(cum_n, {decile_stop}) - greatest(cum_n - n, {decile_start}) AS n",
        )
    )
    deciles_df = split_runs_df.groupBy("decile").agg(
        F.sum("n").alias("loans"),
        expr("sum(n * bad)").alias("defaults"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        round_half_even(expr("sum(n * score) / sum(n)")).alias("avg_score"),
    )
    cum_defaults = F.sum("defaults").over(Window.orderBy("decile"))
    return deciles_df.select(
        "*",
        round_half_even(percent("defaults", "loans"), 2).alias("bad_rate_pct"),
        cum_defaults.alias("cum_defaults"),
        round_half_even(percent(cum_defaults, window_total("defaults")), 2).alias(
            "cum_capture_pct"
        ),
    ).orderBy("decile")


def approval_rate(scored: DataFrame, cutoff: int = policy.APPROVAL_CUTOFF) -> DataFrame:
    """Return the percentage of loans scoring at or above the cutoff, or null for empty input."""
    counts_df = scored.agg(approved_count(cutoff), count("*").alias("loans"))
    return counts_df.select(percent("approved", "loans").alias("approval_rate_pct"))


def cutoff_sweep(
    scored: DataFrame, cutoffs: Sequence[int] = SWEEP_CUTOFFS, label: str = policy.LABEL
) -> DataFrame:
    """Return the approval rate and the default rate of approved loans for each cutoff.

    Loans are grouped by the number of cutoffs they pass, so each is counted once, not per cutoff.
    """
    cutoffs = sorted(set(cutoffs))
    n_passed_sql = " + ".join(
        ["0", *(f"IF(credit_score >= {int(cutoff)}, 1, 0)" for cutoff in cutoffs)]
    )
    counts_df = scored.groupBy(expr(n_passed_sql).alias("passed")).agg(
        *loans_and_defaults(label)
    )
    cutoffs_df = create_local_df(
        scored.sparkSession, enumerate([None, *cutoffs]), "passed int, cutoff int"
    )
    descending_window = Window.orderBy(desc("passed"))
    return (
        fill_missing_counts(cutoffs_df, counts_df, ["passed"])
        .select(
            "cutoff",
            F.sum("loans").over(descending_window).alias("approved"),
            F.sum("defaults").over(descending_window).alias("defaults"),
            window_total("loans").alias("loans"),
        )
        .filter(col("cutoff").isNotNull())
        .withColumn("approval_rate_pct", ratio_or_zero("approved", "loans") * 100)
        .withColumn("default_rate_pct", ratio_or_zero("defaults", "approved") * 100)
        .drop("loans")
        .orderBy("cutoff")
    )


def confusion_counts(
    scored: DataFrame,
    by: Sequence[str] = (),
    threshold: float = 0.5,
    label: str = policy.LABEL,
    weight: str | None = None,
) -> DataFrame:
    """Count true and false positives and negatives per group, with 'bad' as the positive class."""
    predicted_bad = predicted_class(col("predicted_proba"), threshold) == 1
    is_bad = col(label) == 1
    return scored.groupBy(*by).agg(
        count_loans(predicted_bad & is_bad, weight).alias("true_bad"),
        count_loans(predicted_bad & ~is_bad, weight).alias("false_bad"),
        count_loans(~predicted_bad & ~is_bad, weight).alias("true_good"),
        count_loans(~predicted_bad & is_bad, weight).alias("false_good"),
    )


def confusion_matrix(counts_df: DataFrame) -> DataFrame:
    """Reshape a `confusion_counts` row into one row per actual class."""
    rows = stack(
        lit(2),
        lit(policy.GOOD_STATUS),
        "true_good",
        "false_bad",
        lit(policy.BAD_STATUS),
        "false_good",
        "true_bad",
    )
    return counts_df.select(
        rows.alias("actual", "predicted_fully_paid", "predicted_charged_off")
    )


def classification_report(counts_df: DataFrame) -> DataFrame:
    """Compute per-class and average precision, recall and F1 from a `confusion_counts` row."""

    def compute_class_metrics(tp: str, fp: str, fn: str) -> tuple[list[Column], Column]:
        predicted = col(tp) + col(fp)
        support = col(tp) + col(fn)
        f1 = ratio_or_zero(2 * col(tp), predicted + support)
        return [ratio_or_zero(tp, predicted), ratio_or_zero(tp, support), f1], support

    good_metrics, n_goods = compute_class_metrics(
        "true_good", "false_good", "false_bad"
    )
    bad_metrics, n_bads = compute_class_metrics("true_bad", "false_bad", "false_good")
    n_loans = n_goods + n_bads
    null_metric = lit(None).cast("double")
    accuracy = ratio_or_zero(col("true_good") + col("true_bad"), n_loans)
    macro_avgs = [(g + b) / 2 for g, b in zip(good_metrics, bad_metrics)]
    weighted_avgs = [
        ratio_or_zero(g * n_goods + b * n_bads, n_loans)
        for g, b in zip(good_metrics, bad_metrics)
    ]
    rows = stack(
        lit(5),
        lit(policy.GOOD_STATUS),
        *good_metrics,
        n_goods,
        lit(policy.BAD_STATUS),
        *bad_metrics,
        n_bads,
        lit("accuracy"),
        null_metric,
        null_metric,
        accuracy,
        n_loans,
        lit("macro avg"),
        *macro_avgs,
        n_loans,
        lit("weighted avg"),
        *weighted_avgs,
        n_loans,
    )
    return counts_df.select(rows.alias("label", "precision", "recall", "f1", "support"))
