"""Discrimination metrics for predicted default probabilities: KS, ROC, AUC and Gini.

All exact metrics derive from the class curve, which has one row per distinct probability. Tied
probabilities are aggregated map-side, and no task ever holds the whole curve.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    expr,
    inline,
    isnan,
    lag,
    lit,
    rint,
    struct,
    when,
)

from riskloom import policy
from riskloom.functions.outcomes import class_counts
from riskloom.operators.bucketing import BinLookup, apply_bin_lookups
from riskloom.operators.frames import create_local_df, window_total, fill_missing_counts
from riskloom.operators.ordering import running_totals
from riskloom.operators.quantiles import Distribution, Distributions

# The reported KS is evaluated at 200 evenly spaced thresholds from 0 to 1.
KS_GRID_STEPS = 199

# Target loans per block for a curve's running totals. Blocks grow once `MAX_BLOCKS` is reached.
BLOCK_LOANS = 2**17
MAX_BLOCKS = 2**14

# Lower bounds per metric for 'Acceptable' and 'Good' (inclusive) and 'Excellent' (exclusive).
METRIC_GRADES = {
    "ks": (0.30, 0.40, 0.50),
    "gini": (0.30, 0.45, 0.60),
    "auc": (0.60, 0.70, 0.80),
}

# Distance between the two class CDFs of a class curve, null if either class is absent. The
# unnormalized form is scaled to whole numbers so that equal distances compare as exactly equal.
KS_GAP_SQL = (
    "abs(try_divide(cum_bads, total_bads) - try_divide(cum_goods, total_goods))"
)
UNNORMALIZED_KS_GAP_SQL = (
    "abs(double(cum_bads) * total_goods - double(cum_goods) * total_bads)"
)


def class_curve(
    scored: DataFrame,
    by: Sequence[str] = (),
    probability: str = "predicted_proba",
    label: str = policy.LABEL,
    weight: str | None = None,
) -> DataFrame:
    """Return class counts, cumulative counts and totals per group and probability `threshold`."""
    counts_df = (
        scored.where(col(probability).isNotNull() & ~isnan(probability))
        .groupBy(*by, col(probability).cast("double").alias("threshold"))
        .agg(*class_counts(label, weight))
    )
    count_cols = ["goods", "bads"]
    return running_totals(counts_df, ["threshold"], count_cols, by, previous=count_cols)


def table_curve(
    scored: DataFrame,
    probability: str = "predicted_proba",
    label: str = policy.LABEL,
    block_loans: int = BLOCK_LOANS,
) -> DataFrame:
    """Compute the `class_curve` of a saved table's labelled loans, without sampling or checkpoints.

    A histogram scan splits the probabilities into blocks at fixed boundaries and counts the goods
    and bads below each. Further scans subdivide dense ranges, so `scored` must be deterministic
    and cheap to read. The result is recomputed on every action; `class_curve` is cheaper if the
    curve is reused.
    """
    valid_df = scored.select(col(probability).cast("double").alias("threshold"), label)
    valid_df = valid_df.where(col(label).isin(0, 1)).dropna(subset="threshold")
    blocks = _threshold_blocks(valid_df, label, block_loans)
    cuts = blocks["lo"].tolist()[1:]
    block_lookup = BinLookup("threshold", cuts, range(len(cuts) + 1), missing=-1)
    ddl = "block int, hi double, goods_below bigint, bads_below bigint"
    block_stats = blocks[["hi", "goods_below", "bads_below"]].itertuples()
    counts_df = apply_bin_lookups(
        valid_df.groupBy("threshold").agg(*class_counts(label)),
        {"block": block_lookup},
        "int",
    )
    counts_df = counts_df.join(
        broadcast(create_local_df(scored.sparkSession, block_stats, ddl)), "block"
    )

    # Replicate each block's last row into the next block so that `lag` works across boundaries.
    replicate_sql = (
        "explode(IF(threshold = hi, array(block, block + 1), array(block))) AS host"
    )
    is_original = col("host") == col("block")
    block_window = Window.partitionBy("host")
    ordered_window = block_window.orderBy("threshold")
    count_cols = ("goods", "bads")
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cum_counts = {
        name: F.sum(when(is_original, col(name))).over(cumulative_window)
        for name in count_cols
    }
    curve_cols = {
        **{
            f"cum_{name}": col(f"{name}_below") + cum_counts[name]
            for name in count_cols
        },
        **{
            f"total_{name}": lit(int(blocks[name].sum())).cast("bigint")
            for name in count_cols
        },
        **{f"previous_{name}": lag(name).over(ordered_window) for name in count_cols},
    }
    curve = counts_df.selectExpr("*", replicate_sql).withColumns(curve_cols)
    return curve.where(is_original).select("threshold", *count_cols, *curve_cols)


def ranking_metrics(curve: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute AUC, Gini and KS per group of a class curve; null if the group lacks either class.

    AUC is the fraction of correctly ranked (bad, good) pairs, with ties counting half. `threshold`
    is the lowest threshold at which the KS is reached.
    """
    agg_exprs = (
        "ifnull(sum(goods + bads), 0) AS loans",
        "ifnull(sum(bads), 0) AS defaults",
        "try_divide(sum(threshold * (goods + bads)), sum(goods + bads)) AS mean_proba",
        "try_divide(sum(bads * (cum_goods - goods / 2)), double(sum(goods)) * sum(bads)) AS auc",
        f"max({KS_GAP_SQL}) AS ks",
        f"min(IF({KS_GAP_SQL} IS NULL, NULL, struct(-{UNNORMALIZED_KS_GAP_SQL}, threshold))).threshold AS threshold",
    )
    return (
        curve.groupBy(*by)
        .agg(*map(expr, agg_exprs))
        .withColumn("gini", expr("2 * auc - 1"))
    )


def roc_curve(curve: DataFrame, thin: bool = True) -> DataFrame:
    """Return the ROC point at each threshold of an ungrouped class curve, plus the origin.

    With `thin`, drop intermediate points whose preceding and following steps are identical.
    """
    origin_df = curve.selectExpr(
        "0L",
        "0L",
        "double(NULL)",
        "try_divide(0, sum(goods))",
        "try_divide(0, sum(bads))",
    )
    if thin:
        is_first_or_changed = (
            "NOT (goods <=> previous_goods AND bads <=> previous_bads)"
        )
        is_last = "cum_goods = total_goods AND cum_bads = total_bads"
        curve = curve.where(f"{is_first_or_changed} OR {is_last}")
    points_df = curve.selectExpr(
        "total_goods - cum_goods + goods AS false_positives",
        "total_bads - cum_bads + bads AS true_positives",
        "threshold",
        "try_divide(false_positives, total_goods) AS fpr",
        "try_divide(true_positives, total_bads) AS tpr",
    )
    return points_df.union(origin_df)


def grid_point(probability: Column, steps: int = KS_GRID_STEPS) -> Column:
    """Return the smallest `k` for which `probability <= k / steps` holds in floating point."""
    probability = probability.cast("double")
    nearest = rint(probability * steps)
    return nearest.try_cast("int") + (probability > nearest / steps).cast("int")


def grid_curve(
    counts_df: DataFrame, by: Sequence[str] = (), steps: int = KS_GRID_STEPS
) -> DataFrame:
    """Build a class curve from counts per `point_no`, with at most `steps + 1` rows per group."""
    return _cumulative_class_counts(
        counts_df.withColumn("threshold", col("point_no") / steps), by
    )


def ks_curve(
    scored: DataFrame,
    probability: str = "predicted_proba",
    label: str = policy.LABEL,
    steps: int = KS_GRID_STEPS,
) -> DataFrame:
    """Return both class CDFs at every grid point; `is_ks` flags the first maximum gap."""
    point_no = grid_point(col(probability), steps).alias("point_no")
    counts_df = scored.groupBy(point_no).agg(*class_counts(label))
    grid_df = create_local_df(
        scored.sparkSession, ((k,) for k in range(steps + 1)), "point_no int"
    )
    filled_df = fill_missing_counts(
        grid_df, counts_df.where(col("point_no").between(0, steps)), ["point_no"]
    )
    is_max_gap = (
        f"row_number() OVER (ORDER BY {UNNORMALIZED_KS_GAP_SQL} DESC, point_no) = 1"
    )
    return (
        grid_curve(filled_df, steps=steps)
        .selectExpr(
            "point_no",
            "threshold",
            "try_divide(cum_goods, total_goods) AS good_cdf",
            "try_divide(cum_bads, total_bads) AS bad_cdf",
            f"{KS_GAP_SQL} AS gap",
            f"{KS_GAP_SQL} IS NOT NULL AND {is_max_gap} AS is_ks",
        )
        .orderBy("point_no")
    )


def headline_metrics(curve: DataFrame, ks_df: DataFrame) -> DataFrame:
    """Return one row with the exact AUC and Gini of a class curve and the KS of its `ks_curve`."""
    ks_point = ks_df.where("is_ks").agg(F.max(struct("gap", "threshold"))).scalar()
    metrics_df = ranking_metrics(curve).withColumn("widest", ks_point)
    return metrics_df.selectExpr(
        "loans",
        "defaults",
        "widest.gap AS ks",
        "widest.threshold AS ks_threshold",
        "auc",
        "gini",
    )


def grade_metrics(metrics_df: DataFrame) -> DataFrame:
    """Rate the `ks`, `gini` and `auc` of a row of metrics from 'Poor' to 'Excellent'."""

    def grade_metric(
        metric: str, acceptable: float, good: float, excellent: float
    ) -> Column:
        value = col(metric)
        # Round so that floating-point error cannot push a value like 2 * 0.8 - 1 across a boundary.
        rounded = F.round(value, 14)
        rating = (
            when(rounded < acceptable, "Poor")
            .when(rounded < good, "Acceptable")
            .when(rounded <= excellent, "Good")
            .when(rounded > excellent, "Excellent")
        )
        return struct(
            lit(metric).alias("metric"),
            value.alias("metric_value"),
            rating.alias("rating"),
        )

    rows = array(
        *(grade_metric(metric, *bounds) for metric, bounds in METRIC_GRADES.items())
    )
    return metrics_df.select(inline(rows))


def approximate_ranking_metrics(
    scored: DataFrame,
    max_error: float = 0.001,
    probability: str = "predicted_proba",
    label: str = policy.LABEL,
) -> DataFrame:
    """Approximate AUC and KS to within `max_error`, without shuffling the distinct probabilities.

    Probabilities in the same histogram cell are treated as ties. The error is bounded by the
    smaller of a cell's two class fractions, so cells are split until that is at most `max_error`.
    """

    def find_cells_to_split(_: str, dist: Distribution) -> pd.DataFrame:
        bads = dist.cells["bads"]
        goods = dist.cells["rows"] - bads
        return dist.cells[
            np.minimum(goods / goods.sum(), bads / bads.sum()) > max_error
        ]

    distributions = Distributions(scored, [probability], label, resolution=1024)
    distributions.refine(find_cells_to_split)
    cells = [
        (c.hi, c.rows - c.bads, c.bads)
        for c in distributions[probability].cells.itertuples()
    ]
    counts_df = create_local_df(
        scored.sparkSession, cells, "threshold double, goods bigint, bads bigint"
    )
    return ranking_metrics(_cumulative_class_counts(counts_df)).select(
        "loans", "defaults", "auc", "gini", "ks"
    )


def _threshold_blocks(df: DataFrame, label: str, block_loans: int) -> pd.DataFrame:
    """Split `threshold` into ascending ranges and count the goods and bads in and below each."""
    distributions = Distributions(df, ["threshold"], label)
    block_size = max(block_loans, distributions["threshold"].count // MAX_BLOCKS)
    distributions.refine(lambda _, dist: dist.cells[dist.cells["rows"] > block_size])
    cells = distributions["threshold"].cells.assign(
        goods=lambda pdf: pdf["rows"] - pdf["bads"]
    )
    cells_by_block = cells.groupby(
        (cells["rows"].cumsum() - cells["rows"]) // block_size
    )
    blocks = cells_by_block.agg(
        {"lo": "min", "hi": "max", "goods": "sum", "bads": "sum"}
    )
    offsets = {
        f"{name}_below": blocks[name].cumsum() - blocks[name]
        for name in ("goods", "bads")
    }
    return blocks.assign(**offsets).reset_index(drop=True)


def _cumulative_class_counts(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build a class curve with window functions. Each group must have few thresholds."""
    cumulative_window = Window.partitionBy(*by).orderBy("threshold")
    return counts_df.withColumns(
        {
            "cum_goods": F.sum("goods").over(cumulative_window),
            "cum_bads": F.sum("bads").over(cumulative_window),
            "total_goods": window_total("goods", *by),
            "total_bads": window_total("bads", *by),
        }
    )
