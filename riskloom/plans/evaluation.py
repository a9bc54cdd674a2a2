"""Evaluate scored loans and save the tables used by the diagnostic charts."""

from pyspark.sql import DataFrame

from riskloom.operators.decisions import approval_rate, decile_table
from riskloom.operators.discrimination import (
    class_curve,
    headline_metrics,
    ks_curve,
    roc_curve,
)
from riskloom.operators.frames import require_columns
from riskloom.session import run_concurrently
from riskloom.sources.stages import StageFolder


def evaluate(scored: DataFrame, output: StageFolder) -> DataFrame:
    """Save `ks_curve`, `roc_curve`, `deciles` and `metrics`, and return the one-row `metrics`."""
    require_columns(scored, ["loan_id", "bad_loan", "predicted_proba", "credit_score"])
    spark = scored.sparkSession

    def save_curves_and_metrics() -> DataFrame:
        curve, ks_table = run_concurrently(
            spark,
            lambda: class_curve(scored),
            lambda: output.save("ks_curve", ks_curve(scored)),
        )
        approval_pct = approval_rate(scored).scalar()
        metrics = headline_metrics(curve, ks_table).withColumn(
            "approval_rate_pct", approval_pct
        )
        saved_metrics, _ = run_concurrently(
            spark,
            lambda: output.save("metrics", metrics),
            lambda: output.save("roc_curve", roc_curve(curve)),
        )
        return saved_metrics

    metrics, _ = run_concurrently(
        spark,
        save_curves_and_metrics,
        lambda: output.save("deciles", decile_table(scored)),
    )
    return metrics
