"""Compact driver-side representations of a binned feature: its bin counts and its WoE encoding."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.frames import create_local_df


@dataclass(frozen=True)
class FeatureBins:
    """A feature's encoding: ascending `cuts` between left-closed bins, and a WoE per bin.

    Bins are numbered from 1 unless a saved model provides explicit `numbers`.
    """

    feature: str
    cuts: tuple[float, ...]
    woes: tuple[float, ...]
    numbers: tuple[int, ...] = ()

    @property
    def encoded_column(self) -> str:
        """The name of the feature's WoE column."""
        return f"{self.feature}_woe"


@dataclass(frozen=True)
class BinCounts:
    """Good and bad loan counts for each left-closed bin of a feature and for its missing values.

    An all-missing feature has no bins. `varies` is true if there are at least two distinct values.
    """

    feature: str
    cuts: tuple[float, ...]
    goods: tuple[int, ...]
    bads: tuple[int, ...]
    missing_goods: int = 0
    missing_bads: int = 0
    varies: bool = True

    @cached_property
    def totals(self) -> tuple[int, int]:
        """Total good and bad loan counts, including loans with a missing value."""
        return sum(self.goods) + self.missing_goods, sum(self.bads) + self.missing_bads

    @property
    def woes(self) -> tuple[float, ...]:
        """The WoE of each bin."""
        return tuple(map(self.woe, self.goods, self.bads))

    @property
    def binned_iv(self) -> float:
        """The feature's IV, excluding the contribution of missing values."""
        return math.fsum(map(self.iv_term, self.goods, self.bads))

    @property
    def iv(self) -> float:
        """The feature's total IV, including the contribution of missing values."""
        return self.binned_iv + self.iv_term(self.missing_goods, self.missing_bads)

    def woe(self, goods: int, bads: int) -> float:
        """Return the WoE of a bin with these counts, or 0 if either count is zero."""
        total_goods, total_bads = self.totals
        return (
            math.log(goods * total_bads / (bads * total_goods))
            if goods and bads
            else 0.0
        )

    def iv_term(self, goods: int, bads: int) -> float:
        """Return the IV contribution of a bin with these counts, or 0 if either count is zero."""
        if not (goods and bads):
            return 0.0
        total_goods, total_bads = self.totals
        return (goods / total_goods - bads / total_bads) * self.woe(goods, bads)

    def merged(self, starts: Sequence[int]) -> "BinCounts":
        """Merge adjacent bins, starting a new bin at index 0 and at each index in `starts`."""
        spans = list(pairwise([0, *starts, len(self.goods)]))
        return replace(
            self,
            cuts=tuple(self.cuts[start - 1] for start in starts),
            goods=tuple(sum(self.goods[start:stop]) for start, stop in spans),
            bads=tuple(sum(self.bads[start:stop]) for start, stop in spans),
        )

    def encoding(self) -> FeatureBins:
        """Return the cut points and WoE values needed to encode new loans."""
        return FeatureBins(self.feature, self.cuts, self.woes)


def bin_rows(
    spark: SparkSession, features: Iterable[BinCounts], missing: bool = False
) -> DataFrame:
    """Return one row per bin, with null outer edges. With `missing`, missing values form bin 0."""
    rows = []
    for counts in features:
        edges = pairwise([None, *counts.cuts, None])
        bins = list(enumerate(zip(edges, counts.goods, counts.bads), start=1))
        if missing and counts.missing_goods + counts.missing_bads:
            bins.insert(
                0, (0, ((None, None), counts.missing_goods, counts.missing_bads))
            )
        rows += [
            (
                counts.feature,
                bin_no,
                lo,
                hi,
                g,
                b,
                counts.woe(g, b),
                counts.iv_term(g, b),
            )
            for bin_no, ((lo, hi), g, b) in bins
        ]
    schema = """feature string, bin_no int, lo double, hi double, goods bigint, bads bigint,
        woe double, iv_term double"""
    return create_local_df(spark, rows, schema)


def feature_rows(spark: SparkSession, features: Iterable[BinCounts]) -> DataFrame:
    """Return one row per feature with bins as arrays. An all-missing feature gets one empty bin."""
    rows = []
    for counts in features:
        stats = counts if counts.goods else counts.merged(())
        bins = (stats.cuts, stats.goods, stats.bads, stats.woes)
        rows.append(
            (
                stats.feature,
                sum(stats.goods) + sum(stats.bads),
                *bins,
                stats.binned_iv,
                stats.iv,
            )
        )
    schema = """feature string, non_null bigint, cuts array<double>, goods array<bigint>,
        bads array<bigint>, woes array<double>, binned_iv double, iv double"""
    return create_local_df(spark, rows, schema)
