"""Merge adjacent pre-bins to maximise Information Value (IV) under a trend constraint.

The problem is described in Navas-Palencia, "Optimal binning: mathematical programming formulation"
(2020). Spark has already aggregated the loans to a few dozen counts per feature, so it is solved
exactly by dynamic programming.
"""

import operator
from collections import defaultdict
from collections.abc import Iterable
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.bins import BinCounts
from riskloom.operators.frames import create_local_df

# Comparison between consecutive bins' default rates in each phase of a trend. A phase may be empty.
TRENDS = {
    "ascending": (operator.lt,),
    "descending": (operator.gt,),
    "peak": (operator.lt, operator.gt),
    "valley": (operator.gt, operator.lt),
}
TREND_CHOICES = (*TRENDS, "monotone", "auto")

# A peak or valley is harder to explain than a monotonic trend, so it must raise IV by this factor.
MIN_REVERSAL_IV_RATIO = 1.10

# IV terms are summed as integer multiples of this unit, so summation order cannot affect ties.
IV_UNIT = 2.0**-60


class PartialBinning(NamedTuple):
    """A binning of a prefix of the pre-bins. Sorts by highest IV, fewest bins, then lowest cuts."""

    negated_iv: int
    bins: int
    starts: tuple[int, ...]
    phase: int
    last_rate: float


def find_optimal_merge(
    prebins: BinCounts, trend: str, min_share: float = 0.0
) -> BinCounts | None:
    """Return the highest-IV merge in which every bin contains both classes, or None if infeasible.

    `trend` is a key of `TRENDS`, 'monotone' for the better of ascending and descending, or 'auto',
    which also accepts a peak or valley if its IV is sufficiently higher. Each bin contains at least
    `min_share` of the non-missing values.
    """
    if trend not in TREND_CHOICES:
        raise ValueError(f"Unknown trend: {trend!r}")
    if not (any(prebins.goods) and any(prebins.bads)):
        return None

    def find_best(*trends: str) -> BinCounts:
        return prebins.merged(
            min(_search_merges(prebins, name, min_share) for name in trends).starts
        )

    if trend in TRENDS:
        return find_best(trend)
    monotonic = find_best("ascending", "descending")
    if trend == "monotone":
        return monotonic
    reversal = find_best("peak", "valley")
    return (
        reversal
        if reversal.binned_iv > monotonic.binned_iv * MIN_REVERSAL_IV_RATIO
        else monotonic
    )


def compare_trends(spark: SparkSession, features: Iterable[BinCounts]) -> DataFrame:
    """Compute the maximum IV of each feature's non-missing values under each of the four trends."""
    rows = []
    for prebins in features:
        for trend in TRENDS:
            merged = find_optimal_merge(prebins, trend)
            rows.append((prebins.feature, trend, merged.binned_iv if merged else None))
    return create_local_df(spark, rows, "feature string, trend string, iv double")


def _search_merges(prebins: BinCounts, trend: str, min_share: float) -> PartialBinning:
    """Find the optimal merge for one trend by dynamic programming.

    Keeps the best prefix per last bin and phase, since only those constrain the bins that follow.
    """
    cum_goods = list(accumulate(prebins.goods, initial=0))
    cum_bads = list(accumulate(prebins.bads, initial=0))
    prefixes_by_end: dict[int, list[PartialBinning]] = defaultdict(list)
    for stop in range(1, len(cum_goods)):
        for start in range(stop):
            goods = cum_goods[stop] - cum_goods[start]
            bads = cum_bads[stop] - cum_bads[start]
            if (
                not (goods and bads)
                or (goods + bads) / (cum_goods[-1] + cum_bads[-1]) < min_share
            ):
                continue
            rate = bads / (goods + bads)
            gain = round(prebins.iv_term(goods, bads) / IV_UNIT)
            if start == 0:
                prefixes_by_end[stop].append(PartialBinning(-gain, 1, (), 0, rate))
            for phase, follows_trend in enumerate(TRENDS[trend]):
                for prefix in prefixes_by_end[start]:
                    if prefix.phase <= phase and follows_trend(prefix.last_rate, rate):
                        negated_iv = prefix.negated_iv - gain
                        starts = (*prefix.starts, start)
                        prefixes_by_end[stop].append(
                            PartialBinning(
                                negated_iv, prefix.bins + 1, starts, phase, rate
                            )
                        )
                        break
        prefixes_by_end[stop].sort()
    return prefixes_by_end[len(cum_goods) - 1][0]
