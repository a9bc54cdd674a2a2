"""Compare the incumbent model with a challenger on the loans scored by both."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, struct

from riskloom import policy
from riskloom.functions.outcomes import approved_count, loans_and_defaults
from riskloom.operators.discrimination import class_curve, ranking_metrics
from riskloom.operators.frames import create_local_df, fill_missing_counts
from riskloom.operators.quantiles import Distributions
from riskloom.session import cut_lineage

MODELS = ("incumbent", "challenger")

# Swap set labels, keyed by (approved by incumbent, approved by challenger).
DECISIONS = {
    (True, True): "still approved",
    (True, False): "swapped out",
    (False, True): "swapped in",
    (False, False): "still declined",
}


def paired_predictions(scored_df: DataFrame, predictions: DataFrame) -> DataFrame:
    """Inner join scored loans to valid predictions, with one probability column per model.

    Uses the latest valid challenger prediction per loan, breaking ties by highest probability.
    """
    latest_proba = F.max(struct("predicted_at", "predicted_proba"))["predicted_proba"]
    challenger_df = (
        predictions.filter(col("predicted_proba").between(0, 1))
        .groupBy(policy.KEY)
        .agg(latest_proba.alias("challenger"))
    )
    return scored_df.withColumnRenamed("predicted_proba", "incumbent").join(
        challenger_df, policy.KEY
    )


def compare_models(paired_df: DataFrame, label: str = policy.LABEL) -> DataFrame:
    """Compute each model's mean probability, AUC, Gini and KS from `paired_predictions` output."""
    long_df = paired_df.unpivot(label, list(MODELS), "model", "predicted_proba")
    metrics_df = ranking_metrics(
        class_curve(long_df, ["model"], label=label), ["model"]
    )
    models_df = create_local_df(paired_df.sparkSession, zip(MODELS), "model string")
    return fill_missing_counts(models_df, metrics_df, ["model"]).select(
        "model", "loans", "defaults", "mean_proba", "auc", "gini", "ks"
    )


def swap_sets(
    paired_df: DataFrame,
    cutoff: int = policy.APPROVAL_CUTOFF,
    label: str = policy.LABEL,
) -> DataFrame:
    """Compute loan counts and default rates for each swap set.

    The challenger approves as many loans as the incumbent, lowest risk first, plus any ties at the
    threshold. It is the better model if swap-ins have a lower default rate than swap-outs.
    """
    loans = cut_lineage(paired_df.select("credit_score", "challenger", label))
    (n_approved,) = loans.agg(approved_count(cutoff)).first()
    challenger_approves = lit(False)
    if n_approved:
        cutoff_cell = Distributions(loans, ["challenger"]).locate(
            {"challenger": [n_approved]}
        )["challenger"]
        challenger_approves = col("challenger") <= cutoff_cell["lo"].item()

    approval_cols = (
        (col("credit_score") >= cutoff).alias("before"),
        challenger_approves.alias("after"),
    )
    default_rate = avg(label).alias("default_rate")
    counts_df = loans.groupBy(*approval_cols).agg(
        *loans_and_defaults(label), default_rate
    )
    rows = [(*approvals, name) for approvals, name in DECISIONS.items()]
    decisions_df = create_local_df(
        loans.sparkSession, rows, "before boolean, after boolean, decision string"
    )
    return fill_missing_counts(decisions_df, counts_df, ["before", "after"]).drop(
        "before", "after"
    )
