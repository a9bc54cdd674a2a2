"""Score history analyses: latest scores, tier migration and drift.

Each loan's first and latest records are selected by aggregation rather than window ranking.
Map-side partial aggregation prevents frequently scored loans from causing data skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, lit, struct, to_date

from riskloom import policy
from riskloom.functions.evidence import information_value
from riskloom.functions.loans import month_label, month_start
from riskloom.functions.scores import risk_tier, tier_number
from riskloom.operators.frames import window_total


def latest_scores(
    history: DataFrame, previous_result: DataFrame | None = None
) -> DataFrame:
    """Return each loan's latest score and score count, merged with `previous_result` if given."""
    scores = history.withColumn("times_scored", lit(1))
    if previous_result is not None:
        scores = scores.unionByName(previous_result, allowMissingColumns=True)
    latest = F.max(_time_ordered_struct("credit_score", "predicted_proba"))
    tier = risk_tier(col("latest.credit_score")).alias("risk_tier")
    return (
        scores.groupBy(policy.KEY)
        .agg(latest.alias("latest"), F.sum("times_scored").alias("times_scored"))
        .select(policy.KEY, "latest.*", tier, "times_scored")
    )


def attach_scores(loans: DataFrame, history: DataFrame) -> DataFrame:
    """Left join each loan to its latest score, which is null if the loan was never scored."""
    return loans.join(latest_scores(history), policy.KEY, "left").fillna(
        0, ["times_scored"]
    )


def tier_migration(history: DataFrame) -> DataFrame:
    """Summarise transitions from first to latest risk tier for loans scored more than once."""
    record = _time_ordered_struct("credit_score")
    first = col("first.credit_score")
    last = col("last.credit_score")
    return (
        history.groupBy(policy.KEY)
        .agg(
            F.min(record).alias("first"),
            F.max(record).alias("last"),
            count("*").alias("scores"),
        )
        .filter(col("scores") > 1)
        .groupBy(risk_tier(first).alias("from_tier"), risk_tier(last).alias("to_tier"))
        .agg(count("*").alias("loans"), avg(last - first).alias("avg_score_change"))
        .select(
            "from_tier",
            "to_tier",
            "loans",
            (col("loans") / window_total("loans", "from_tier")).alias("share"),
            "avg_score_change",
        )
    )


def daily_tier_mix(history: DataFrame) -> DataFrame:
    """Aggregate a batch or stream of scores by day and tier, excluding null timestamps."""
    return (
        history.filter(col("scored_at").isNotNull())
        .groupBy(
            to_date("scored_at").alias("score_day"),
            risk_tier(col("credit_score")).alias("risk_tier"),
        )
        .agg(
            count("*").alias("scores"),
            avg("credit_score").alias("avg_score"),
            (F.sum("predicted_proba").cast("double") / count("*")).alias("avg_proba"),
        )
    )


def score_stability(history: DataFrame, baseline: DataFrame) -> DataFrame:
    """Compute the monthly Population Stability Index (PSI) of the tier mix against `baseline`.

    PSI uses the Information Value formula, with two populations in place of the two classes.
    """
    tier = tier_number(col("credit_score")).alias("tier_no")
    expected_share = (col("count") / window_total("count")).alias("expected")
    expected = baseline.groupBy(tier).count().select("tier_no", expected_share)
    actual = (
        history.filter(col("scored_at").isNotNull())
        .groupBy(month_start("scored_at").alias("score_month"), tier)
        .agg(count("*").alias("scores"), F.sum("credit_score").alias("score_sum"))
        .withColumn("actual", col("scores") / window_total("scores", "score_month"))
    )
    return (
        actual.join(broadcast(expected), "tier_no", "left")
        .groupBy("score_month")
        .agg(
            F.sum("scores").alias("scores"),
            (F.sum("score_sum") / F.sum("scores")).alias("avg_score"),
            F.sum(information_value(col("actual"), col("expected"))).alias("psi"),
        )
        .withColumn("score_month", month_label("score_month"))
    )


def _time_ordered_struct(*value_cols: str) -> Column:
    """Build a struct that sorts by `scored_at` (nulls first), with `score_id` as the tiebreaker."""
    return struct("scored_at", "score_id", *value_cols)
