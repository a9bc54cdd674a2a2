"""Exact class curves for overlapping groups, shuffling each loan at most once.

Loans are bucketed into blocks of ascending probability. A `class_curve` over the block IDs is
aggregated map-side and gives each group its cumulative counts below each block. One task per block
then computes the per-threshold counts, so loans can be exploded into groups after the shuffle.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get,
    isnan,
    lead,
    lit,
    shiftright,
    struct,
)

from riskloom import policy
from riskloom.functions.outcomes import count_loans
from riskloom.functions.sqltext import quoted
from riskloom.operators.bucketing import BinLookup, apply_bin_lookups
from riskloom.operators.discrimination import BLOCK_LOANS, MAX_BLOCKS

BLOCK, RANGE = "_block", "_range"


class CurveBlocks:
    """Assigns a `BLOCK` ID to each loan that has a probability and exposes the result as `loans`.

    Block edges are approximate quantiles, which balance the tasks without affecting results. Each
    edge is an odd-numbered, single-value block, so heavily tied values only need counting. The even
    blocks in between hold up to about `BLOCK_LOANS` rows after each loan explodes to `copies` rows.

    `scored` is scanned several times, so it must be deterministic and cheap to read.
    """

    def __init__(
        self, scored: DataFrame, copies: int, probability: str = "predicted_proba"
    ) -> None:
        self._threshold = col(probability).cast("double").alias("threshold")
        valid_df = scored.filter(col(probability).isNotNull() & ~isnan(probability))
        parallelism = scored.sparkSession.sparkContext.defaultParallelism
        n_ranges = min(
            max(scored.count() * copies // BLOCK_LOANS + 1, parallelism, 2), MAX_BLOCKS
        )
        levels = [k / n_ranges for k in range(1, n_ranges)]
        quantiles = valid_df.select(self._threshold).approxQuantile(
            "threshold", levels, 0.25 / n_ranges
        )
        self._edges = sorted(set(quantiles))
        cuts = [
            cut
            for edge in self._edges
            for cut in (edge, math.nextafter(edge, math.inf))
        ]
        block_lookup = BinLookup(probability, cuts, range(len(cuts) + 1), missing=-1)
        self.loans = apply_bin_lookups(valid_df, {BLOCK: block_lookup}, "int")

    def gathered(self) -> DataFrame:
        """Return the loans that do not fall on an edge, with one partition per `RANGE`."""
        return self._by_range(self.loans.filter(col(BLOCK) % 2 == 0))

    def refine(
        self,
        block_curve: DataFrame,
        members_df: DataFrame,
        by: Sequence[str],
        label: str = policy.LABEL,
    ) -> DataFrame:
        """Return class counts, cumulative counts and totals per group and distinct probability.

        `block_curve` is the groups' `class_curve` over `BLOCK`. Its edge rows are already exact.
        The rest are expanded using `members_df`, the `gathered` loans exploded to a row per group.
        """
        # A struct join key is null-safe. Each task hashes only the groups in its own range.
        group_key = struct(*by).alias("_group")
        blocks_df = block_curve.select(
            "*", group_key, col("threshold").cast("int").alias(BLOCK)
        )
        blocks_df = self._by_range(blocks_df.drop("threshold")).hint("shuffle_hash")
        counts_df = self._steps(members_df, by, label).select(
            "*", group_key, (col(RANGE) * 2).alias(BLOCK)
        )
        joined_df = counts_df.drop(*by).join(
            blocks_df, [RANGE, BLOCK, "_group"], "right"
        )

        edge = get(lit(self._edges).cast("array<double>"), RANGE)
        return joined_df.select(
            *by,
            coalesce("threshold", edge).alias("threshold"),
            expr("ifnull(tied_goods, goods) AS goods"),
            expr("ifnull(tied_bads, bads) AS bads"),
            expr("cum_goods - goods + ifnull(goods_so_far, goods) AS cum_goods"),
            expr("cum_bads - bads + ifnull(bads_so_far, bads) AS cum_bads"),
            "total_goods",
            "total_bads",
        )

    def _by_range(self, df: DataFrame) -> DataFrame:
        """Partition by `RANGE` (an even block and its upper edge) to allow co-partitioned joins."""
        with_range_df = df.withColumn(RANGE, shiftright(BLOCK, 1))
        return with_range_df.repartitionById(len(self._edges) + 1, RANGE)

    def _steps(self, members_df: DataFrame, by: Sequence[str], label: str) -> DataFrame:
        """Count goods and bads per distinct probability, with running totals within each block.

        Ties are counted with a window over the sorted rows, which uses less memory than grouping.
        """
        window = Window.partitionBy(*by, RANGE).orderBy("threshold")
        tie_window = window.rangeBetween(Window.currentRow, Window.currentRow)
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        goods, bads = (count_loans(col(quoted(label)) == value) for value in (0, 1))
        counts_df = members_df.withColumn("threshold", self._threshold).select(
            RANGE,
            *by,
            "threshold",
            goods.over(tie_window).alias("tied_goods"),
            bads.over(tie_window).alias("tied_bads"),
            goods.over(cumulative_window).alias("goods_so_far"),
            bads.over(cumulative_window).alias("bads_so_far"),
            lead("threshold").over(window).alias("_next"),
        )
        return counts_df.filter("NOT threshold <=> _next").drop("_next")
