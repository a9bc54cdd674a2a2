"""Pre-binning for multiple features: candidate cut points with good and bad counts per bin."""

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, expr

from riskloom import policy
from riskloom.operators.bins import BinCounts
from riskloom.operators.frames import create_local_df, melt_numbers
from riskloom.operators.ordering import running_totals
from riskloom.operators.quantiles import Distributions


class CutPoint(NamedTuple):
    """A boundary in a feature's sorted values, with the cumulative row and bad counts below it."""

    rows: int
    bads: int
    cut: float | None = None


class TreeNode(NamedTuple):
    """A bin of the feature at `position` that is a candidate for a decision tree split."""

    position: int
    start: CutPoint
    stop: CutPoint
    min_rows: int


def quantile_prebins(
    loans: DataFrame,
    features: Sequence[str],
    label: str = policy.LABEL,
    max_bins: int = 20,
    tolerance: float = 0.0,
) -> list[BinCounts]:
    """Build up to `max_bins` non-empty, equal-frequency bins per feature. Ties share a bin.

    `tolerance` is the relative rank error allowed for each cut, which saves scans. Bin counts are
    always exact, as they are a by-product of the quantile search.
    """
    distributions = Distributions(
        loans, features, label, resolution=256 if tolerance else 128
    )
    ranks = {
        name: [
            math.ceil(Fraction(k * distributions[name].count, max_bins))
            for k in range(1, max_bins)
        ]
        for name in features
        if distributions[name].count
    }
    quantile_cells = distributions.locate(ranks, tolerance)

    result = []
    for name in features:
        dist = distributions[name]
        cells = dist.cells
        edges = []
        if dist.count:
            cum_counts = cells[["rows", "bads"]].cumsum().to_numpy().tolist()
            starts = sorted(set(quantile_cells[name].index) - {0})
            edges = [
                CutPoint(*cum_counts[start - 1], float(cells["lo"][start]))
                for start in starts
            ]
            edges = [CutPoint(0, 0), *edges, CutPoint(*cum_counts[-1])]
        varies = bool(cells["lo"].min() < cells["hi"].max())
        result.append(
            _build_bin_counts(name, edges, dist.missing, dist.missing_bads, varies)
        )
    return result


def tree_prebins(
    loans: DataFrame,
    features: Sequence[str],
    label: str = policy.LABEL,
    max_bins: int = 20,
) -> list[BinCounts]:
    """Build pre-bins from the leaves of one exact decision tree per feature.

    Each leaf contains at least `1 / max_bins` of the non-missing values. One scan of the loans
    produces cumulative class counts per distinct value. Each level of all trees then takes a single
    aggregation over those counts, which evaluates every candidate split.
    """
    counts = (
        melt_numbers(loans, features, [label])
        .filter("value IS NOT NULL")
        .groupBy("position", "value")
        .agg(count("*").alias("n"), F.sum(label).alias("bads"))
    )
    cum_counts = running_totals(
        counts, ["value"], ["n", "bads"], ["position"], previous=["value"]
    )
    cuts = cum_counts.selectExpr(
        "position",
        "cum_n - n AS rows_before",
        "cum_bads - bads AS bads_before",
        # The midpoint of two adjacent doubles may round down, and would then not separate them.
        "ifnull(nullif((previous_value + value) / 2, previous_value), value) AS cut",
        "IF(cum_n = n, struct(total_n, total_bads, n < total_n), NULL) AS whole",
    )
    cuts.persist()
    try:
        totals = dict(
            cuts.filter("rows_before = 0").select("position", "whole").collect()
        )
        edges = {
            i: [CutPoint(0, 0), CutPoint(rows, bads)]
            for i, (rows, bads, _) in totals.items()
        }
        frontier = [
            TreeNode(i, start, stop, math.ceil(Fraction(stop.rows, max_bins)))
            for i, (start, stop) in edges.items()
        ]
        while frontier := [node for node in frontier if _can_split(node)]:
            splits = _find_best_splits(cuts, frontier)
            frontier = []
            for node, cut_point in splits:
                edges[node.position].append(cut_point)
                frontier += [
                    node._replace(stop=cut_point),
                    node._replace(start=cut_point),
                ]
    finally:
        cuts.unpersist()

    all_rows, all_bads = loans.agg(count("*"), count_if(col(label) == 1)).first()
    result = []
    for i, name in enumerate(features):
        rows, bads, varies = totals.get(i, (0, 0, False))
        sorted_edges = sorted(edges.get(i, ()))
        result.append(
            _build_bin_counts(
                name, sorted_edges, all_rows - rows, all_bads - bads, varies
            )
        )
    return result


def _can_split(node: TreeNode) -> bool:
    rows = node.stop.rows - node.start.rows
    bads = node.stop.bads - node.start.bads
    return rows >= 2 * node.min_rows and 0 < bads < rows


def _find_best_splits(
    cuts: DataFrame, frontier: Sequence[TreeNode]
) -> list[tuple[TreeNode, CutPoint]]:
    """Find the split that most reduces Gini impurity for each node.

    Ties go to the lowest cut. Nodes where no split reduces impurity are omitted.
    """
    nodes = create_local_df(
        cuts.sparkSession,
        (
            (node_id, position, start.rows, start.bads, stop.rows, stop.bads, min_rows)
            for node_id, (position, start, stop, min_rows) in enumerate(frontier)
        ),
        """node int, position int, start_rows bigint, start_bads bigint, stop_rows bigint,
        stop_bads bigint, min_rows bigint""",
    )
    candidates = (
        cuts.join(broadcast(nodes), "position")
        .filter("rows_before BETWEEN start_rows + min_rows AND stop_rows - min_rows")
        .selectExpr(
            "node",
            "struct(rows_before, bads_before, cut) AS mark",
            "double(rows_before - start_rows) AS left_rows",
            "double(bads_before - start_bads) AS left_bads",
            "double(stop_rows - rows_before) AS right_rows",
            "double(stop_bads - bads_before) AS right_bads",
        )
    )
    # Impurity decrease scaled by node size. In this form an uninformative split gains exactly 0.
    gain = "pow(left_bads * right_rows - right_bads * left_rows, 2) / (left_rows * right_rows)"
    best = candidates.groupBy("node").agg(
        expr(f"min(struct(-{gain} AS change, mark)) AS best")
    )
    splits = best.filter("best.change < 0").selectExpr("node", "best.mark")
    return [
        (frontier[node_id], CutPoint(*cut_point))
        for node_id, cut_point in splits.collect()
    ]


def _build_bin_counts(
    feature: str,
    edges: Sequence[CutPoint],
    missing: int,
    missing_bads: int,
    varies: bool,
) -> BinCounts:
    counts = [
        (stop.rows - start.rows, stop.bads - start.bads)
        for start, stop in pairwise(edges)
    ]
    return BinCounts(
        feature,
        cuts=tuple(edge.cut for edge in edges[1:-1]),
        goods=tuple(rows - bads for rows, bads in counts),
        bads=tuple(bads for _, bads in counts),
        missing_goods=missing - missing_bads,
        missing_bads=missing_bads,
        varies=varies,
    )
