"""Monitoring metrics, updated incrementally from each batch and the state of previous batches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, inline, lit, struct, when

from riskloom import policy
from riskloom.functions.loans import month_label, month_start
from riskloom.functions.numbers import percent
from riskloom.functions.outcomes import approved_count
from riskloom.functions.parsing import issue_month
from riskloom.operators.discrimination import KS_GAP_SQL, grid_curve, grid_point
from riskloom.operators.ledger import default_rate_pct

# Status precedence, lowest first, to break ties between loan versions with the same export time.
NOT_CLOSED, REPAID, DEFAULTED = range(3)


def loan_versions(raw: DataFrame) -> DataFrame:
    """Map each raw row to a sortable `version` struct. A loan's maximum version is current."""
    status = col("loan_status")
    outcome = (
        when(status == policy.BAD_STATUS, DEFAULTED)
        .when(status == policy.GOOD_STATUS, REPAID)
        .otherwise(NOT_CLOSED)
    )
    month = issue_month(col("issue_d"))
    version = struct("exported_at", outcome.alias("outcome"), month.alias("month"))
    return raw.select(policy.KEY, version.alias("version"))


def detect_version_changes(incoming: DataFrame, current: DataFrame | None) -> DataFrame:
    """Return new and updated loans with their latest `version` and the one it `replaced`."""
    latest = incoming.groupBy(policy.KEY).agg(F.max("version").alias("version"))
    if current is None:
        return latest.withColumn(
            "replaced", lit(None).cast(latest.schema["version"].dataType)
        )
    joined = latest.join(
        current.withColumnRenamed("version", "replaced"), policy.KEY, "left"
    )
    return joined.filter("replaced IS NULL OR version > replaced")


def apply_trend_changes(changes: DataFrame, trend: DataFrame | None) -> DataFrame:
    """Update the monthly default trend by adding new versions and retracting replaced ones."""

    def build_delta(version_col: str, sign: int) -> Column:
        return struct(
            f"{version_col}.month", f"{version_col}.outcome", lit(sign).alias("sign")
        )

    deltas = (
        changes.select(
            inline(array(build_delta("version", 1), build_delta("replaced", -1)))
        )
        .filter(f"month IS NOT NULL AND outcome != {NOT_CLOSED}")
        .groupBy("month")
        .agg(
            F.sum("sign").alias("total_loans"),
            expr(f"sum(IF(outcome = {DEFAULTED}, sign, 0))").alias("defaults"),
        )
        .select(month_label("month").alias("issue_month"), "total_loans", "defaults")
    )
    totals = _merge_counts(deltas, trend, ["issue_month"])
    return totals.filter("total_loans > 0").select("*", default_rate_pct())


def outcome_counts(
    scores: DataFrame, loans: DataFrame, earlier: DataFrame | None
) -> DataFrame:
    """Count good, bad and approved scores per month and KS grid point, adding `earlier` counts.

    Scores are pre-aggregated per loan so that loans with long histories do not skew the join.
    """
    group_keys = ["score_month", "point_no"]
    counts = (
        scores.filter(col("scored_at").isNotNull())
        .groupBy(
            policy.KEY,
            month_start("scored_at").alias("score_month"),
            grid_point(col("predicted_proba")).alias("point_no"),
        )
        .agg(count("*").alias("scores"), approved_count())
        .join(loans.select(policy.KEY, policy.LABEL), policy.KEY)
        .groupBy(*group_keys)
        .agg(
            F.sum(col("scores") * (1 - col(policy.LABEL))).alias("goods"),
            F.sum(col("scores") * col(policy.LABEL)).alias("bads"),
            F.sum("approved").alias("approved"),
        )
    )
    return _merge_counts(counts, earlier, group_keys)


def monthly_metrics(counts: DataFrame) -> DataFrame:
    """Compute monthly score volume, defaults, approval rate and KS from `outcome_counts`."""
    score_count = F.sum(col("goods") + col("bads"))
    return (
        grid_curve(counts, ["score_month"])
        .groupBy("score_month")
        .agg(
            score_count.alias("scores"),
            F.sum("bads").alias("defaults"),
            percent(F.sum("approved"), score_count).alias("approval_rate_pct"),
            F.max(expr(KS_GAP_SQL)).alias("ks"),
        )
        .withColumn("score_month", month_label("score_month"))
    )


def _merge_counts(
    counts: DataFrame, earlier: DataFrame | None, key: list[str]
) -> DataFrame:
    if earlier is None:
        return counts
    sums = [F.sum(name).alias(name) for name in counts.columns if name not in key]
    return counts.unionByName(earlier.select(*counts.columns)).groupBy(*key).agg(*sums)
