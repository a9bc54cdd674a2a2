"""Tests for pre-binning, optimal bin merging and feature selection, using brute-force references."""

import logging
import math
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.errors import MissingInputError, InsufficientTrainingDataError
from riskloom.operators import prebinning, selection
from riskloom.operators.bins import BinCounts, FeatureBins
from riskloom.operators.merging import find_optimal_merge
from riskloom.operators.woe import encode
from riskloom.queries import binning
from tests.support import (
    get_trend_pattern,
    run_duckdb_sql,
    collect_sorted_rows,
    run_reference_sql,
    table,
)

# Regex for the sequence of default rate changes each trend allows (u = up, d = down).
TREND_PATTERNS = {
    "ascending": "u*",
    "descending": "d*",
    "peak": "u*d*",
    "valley": "d*u*",
}


def counts(goods, bads, **kwargs) -> BinCounts:
    cuts = tuple(map(float, range(1, len(goods))))
    return BinCounts("x", cuts, tuple(goods), tuple(bads), **kwargs)


def allowed_merges(prebins, trend, min_share):
    cut_indices = range(1, len(prebins.goods))
    total_rows = sum(prebins.totals)
    for num_cuts in range(len(prebins.goods)):
        for merged in map(prebins.merged, combinations(cut_indices, num_cuts)):
            bins = zip(merged.goods, merged.bads)
            if all(g and b and (g + b) / total_rows >= min_share for g, b in bins):
                if re.fullmatch(
                    TREND_PATTERNS[trend], get_trend_pattern(merged.goods, merged.bads)
                ):
                    yield merged


@settings(max_examples=300, deadline=None, database=None)
@given(
    bins=st.lists(
        st.tuples(st.integers(0, 12), st.integers(0, 6)), min_size=1, max_size=8
    ),
    trend=st.sampled_from(list(TREND_PATTERNS)),
    min_share=st.sampled_from([0.0, 0.05, 0.3]),
)
def test_optimal_merge_matches_exhaustive_search(bins, trend, min_share):
    prebins = counts(*zip(*bins))
    candidates = list(allowed_merges(prebins, trend, min_share))
    best = find_optimal_merge(prebins, trend, min_share)
    if candidates:
        assert best in candidates
        assert best.iv == pytest.approx(
            max(merged.iv for merged in candidates), abs=1e-12
        )
    else:
        assert best is None


def test_optimal_merge_breaks_ties_by_lower_cut():
    assert find_optimal_merge(counts([9, 1, 9], [1, 9, 1]), "monotone").cuts == (1.0,)


def test_auto_trend_requires_clear_iv_gain_for_non_monotonic_bins():
    weak_peak = counts([90, 70, 50, 52], [10, 30, 50, 48])
    strong_peak = counts([90, 70, 50, 90], [10, 30, 50, 10])
    assert find_optimal_merge(weak_peak, "auto") == find_optimal_merge(
        weak_peak, "ascending"
    )
    assert find_optimal_merge(strong_peak, "auto") == strong_peak


def test_unknown_trend_raises():
    with pytest.raises(ValueError, match="sideways"):
        find_optimal_merge(counts([1], [1]), "sideways")


def test_woe_and_iv_match_known_values():
    bin_counts = counts([90, 60], [10, 40])
    assert bin_counts.woes == pytest.approx([1.098612, -0.693147], abs=1e-6)
    assert bin_counts.iv == pytest.approx(0.716704, abs=1e-6)
    assert counts([90], [10], missing_goods=60, missing_bads=40).iv == pytest.approx(
        bin_counts.iv
    )


def test_filter_by_iv_threshold_is_exclusive():
    bin_counts = counts([90, 60], [10, 40])
    assert selection.filter_by_iv([bin_counts], 0.7) == [bin_counts]
    with pytest.raises(InsufficientTrainingDataError, match="0.7167"):
        selection.filter_by_iv([bin_counts], bin_counts.iv)


def exact_tree_splits(points, least):
    """Return decision tree cuts for ascending `(value, label)` points, using exact arithmetic."""

    def impurity(samples):
        num_bads = sum(label for _, label in samples)
        return Fraction(num_bads * (len(samples) - num_bads), len(samples))

    split_indices = range(least, len(points) - least + 1)
    splits = [
        (impurity(points[:idx]) + impurity(points[idx:]), idx)
        for idx in split_indices
        if points[idx - 1][0] < points[idx][0]
    ]
    if not splits or min(splits)[0] >= impurity(points):
        return []
    _, idx = min(splits)
    cut = (points[idx - 1][0] + points[idx][0]) / 2
    return [
        *exact_tree_splits(points[:idx], least),
        cut,
        *exact_tree_splits(points[idx:], least),
    ]


def test_tree_prebins_match_reference_tree(spark, as_on_a_cluster):
    rng = np.random.default_rng(11)
    continuous = rng.normal(size=400)
    labels = (rng.random(400) < 1 / (1 + np.exp(1 - continuous))).astype(int).tolist()
    columns = [
        continuous.tolist(),
        continuous.round().tolist(),
        rng.random(400).round(2).tolist(),
    ]
    rows = [*zip(*columns, labels), (None, math.nan, None, 1)]
    loans_df = table(
        spark, rows, "smooth double, heaped double, noise double, bad_loan int"
    )
    for values, actual in zip(
        columns, prebinning.tree_prebins(loans_df, loans_df.columns[:-1])
    ):
        assert list(actual.cuts) == exact_tree_splits(
            sorted(zip(values, labels)), least=20
        )
        assert (sum(actual.bads), actual.missing_goods, actual.missing_bads) == (
            sum(labels),
            0,
            1,
        )


def test_tree_prebins_split_adjacent_doubles(spark):
    next_double = math.nextafter(1.0, 2.0)
    loans_df = table(spark, [(1.0, 0), (next_double, 1)], "x double, bad_loan int")
    assert prebinning.tree_prebins(loans_df, ["x"])[0].cuts == (next_double,)


@pytest.mark.parametrize("prebins", selection.PREBINNERS)
def test_unbinnable_features_are_skipped_with_warning(spark, caplog, prebins):
    rows = [(str(n), 7, None, None if n % 3 else n, int(n % 3 == 0)) for n in range(60)]
    loans_df = table(
        spark, rows, "text string, constant int, blank int, only_bad int, outcome int"
    )
    with caplog.at_level(logging.WARNING):
        fitted_bins = selection.fit_bins(
            loans_df, [*loans_df.columns[:-1], "absent"], "outcome", prebins
        )
    assert [bins.feature for bins in fitted_bins] == ["text"]
    assert all(
        f"Skipping {name}" in caplog.text for name in ("constant", "blank", "only_bad")
    )


def test_missing_and_unparseable_values_encode_as_zero(spark):
    bins = [FeatureBins("x", (5.0,), (0.25, -0.5))]
    encoded_df = encode(table(spark, ["4.9", "5", "junk", None], "x string"), bins)
    assert collect_sorted_rows(encoded_df.select("x_woe")) == [
        (-0.5,),
        (0.0,),
        (0.0,),
        (0.25,),
    ]
    with pytest.raises(MissingInputError, match="x"):
        encode(spark.range(1), bins)


def test_approx_prebins_have_bounded_rank_error_and_exact_counts(spark, data_dir):
    loans_pdf = run_duckdb_sql(data_dir, "SELECT * FROM loan_applications").df()
    result = binning.approx_prebins(spark, data_dir).collect()
    assert len(result) == 18
    for feature, n, cuts, goods, bads, iv in result:
        non_null_pdf = loans_pdf[loans_pdf[feature].notna()]
        values = np.sort(non_null_pdf[feature].to_numpy(float))
        assert n == len(values)
        for k in range(1, 20):
            within_tolerance = np.abs(np.arange(1, n + 1) - k * n / 20) <= 0.002 * n + 1
            assert {values[0], *cuts} & set(values[within_tolerance])

        bin_indices = np.searchsorted(
            cuts, non_null_pdf[feature].to_numpy(float), side="right"
        )
        assert bads == np.bincount(bin_indices, non_null_pdf.bad_loan).tolist()
        assert goods == np.bincount(bin_indices, 1 - non_null_pdf.bad_loan).tolist()
        shares = zip(
            goods / (1 - loans_pdf.bad_loan).sum(), bads / loans_pdf.bad_loan.sum()
        )
        assert iv == pytest.approx(
            sum((g - b) * math.log(g / b) for g, b in shares if g and b)
        )


def test_auto_trend_bins_merge_tree_leaves_with_at_most_one_trend_reversal(
    spark, awkward_dir
):
    leaves = (
        run_reference_sql(awkward_dir, "tree_prebins")
        .sort_values("bin_no")
        .groupby("feature")
    )
    actual_pdf = (
        binning.auto_trend_bins(spark, awkward_dir).where("bin_no > 0").toPandas()
    )
    assert set(actual_pdf.feature) == set(leaves.groups) - {"out_prncp"}
    for feature, bins in actual_pdf.sort_values("bin_no").groupby("feature"):
        feature_leaves = leaves.get_group(feature)
        assert set(bins.lo.dropna()) <= set(feature_leaves.lo.dropna())
        assert (
            bins[["goods", "bads"]]
            .sum()
            .equals(feature_leaves[["goods", "bads"]].sum())
        )
        assert re.fullmatch("u*d*|d*u*", get_trend_pattern(bins.goods, bins.bads))
        assert bins.goods.min() > 0 and bins.bads.min() > 0
