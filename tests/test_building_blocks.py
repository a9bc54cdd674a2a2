"""Tests for quantiles, running totals, row numbering, bin lookups and seeded sampling."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from riskloom.errors import TooManyRowsError
from riskloom.operators import frames, ordering, quantiles, sampling
from riskloom.operators.bucketing import BinLookup, apply_bin_lookups
from tests.support import assert_same_rows, explain_plan, collect_sorted_rows, table

RNG = np.random.default_rng(3)
NUM_ROWS = 3000

# Distributions that a histogram with fixed buckets cannot resolve.
EDGE_CASE_COLUMNS = {
    "wide": RNG.normal(size=NUM_ROWS) * 10.0 ** RNG.integers(-300, 300, NUM_ROWS),
    "crowded": 0.25 + RNG.integers(0, 500, NUM_ROWS) * 2.0**-54,
    "heaped": np.where(
        RNG.random(NUM_ROWS) < 0.6, 36.0, RNG.normal(36, 0.01, NUM_ROWS)
    ),
    "signed": RNG.choice([-0.0, 0.0, -5e-324, 5e-324, -1.5, 2.5], NUM_ROWS),
    "gappy": np.where(
        RNG.random(NUM_ROWS) < 0.5, np.nan, RNG.exponential(size=NUM_ROWS)
    ),
}


@pytest.fixture(scope="module")
def hard(spark):
    schema = ", ".join(f"{name} double" for name in EDGE_CASE_COLUMNS)
    return table(
        spark, zip(*(values.tolist() for values in EDGE_CASE_COLUMNS.values())), schema
    )


@pytest.mark.parametrize("cells_per_scan", [64, quantiles.CELLS_PER_SCAN])
def test_exact_quantiles_match_numpy_regardless_of_cells_per_scan(
    hard, monkeypatch, cells_per_scan
):
    monkeypatch.setattr(quantiles, "CELLS_PER_SCAN", cells_per_scan)
    levels = [0, 0.25, 0.5, 0.99, 1]
    actual = quantiles.exact_quantiles(hard, list(EDGE_CASE_COLUMNS), levels)
    for name, values in EDGE_CASE_COLUMNS.items():
        assert actual[name] == pytest.approx(
            np.nanquantile(values, levels), rel=1e-12, abs=0
        ), name


def test_exact_quantiles_handle_all_missing_columns_and_infinities(spark):
    df = table(
        spark,
        [(None, -math.inf), (math.nan, 1.0), (None, math.inf)],
        "a double, b double",
    )
    actual = quantiles.exact_quantiles(df, ["a", "b"], [0.5, 1])
    assert actual == {"a": [None, None], "b": [1.0, math.inf]}


def test_exact_quantiles_raise_when_max_cells_exceeded(hard, monkeypatch):
    monkeypatch.setattr(quantiles, "MAX_CELLS", 100)
    with pytest.raises(TooManyRowsError, match="fewer columns"):
        quantiles.exact_quantiles(hard, ["wide"], [0.5])


def test_approximate_percentiles_stay_within_rank_error(hard):
    estimates_df = quantiles.approximate_percentiles(
        hard, list(EDGE_CASE_COLUMNS), [25, 50, 75, 99], 0.01
    )
    for name, group in estimates_df.toPandas().groupby("column_name"):
        values = EDGE_CASE_COLUMNS[name][~np.isnan(EDGE_CASE_COLUMNS[name])]
        assert group.sort_values("percentile").estimate.is_monotonic_increasing
        for row in group.itertuples():
            rank = row.n * row.percentile / 100
            tolerance = 0.01 * row.n + 1
            assert row.n == len(values)
            assert (values < row.estimate).sum() <= rank + tolerance
            assert (values <= row.estimate).sum() >= rank - tolerance


def test_grouped_quantiles_handle_skewed_and_null_keys(spark, as_on_a_cluster):
    groups = RNG.choice(np.array(["hot", "hot", "hot", "a", None]), NUM_ROWS)
    values = EDGE_CASE_COLUMNS["gappy"].round(2)
    df = table(spark, zip(groups, values.tolist()), "g string, x double")
    actual_df = quantiles.grouped_quantiles(
        df, ["g"], {"mid": ("x", 0.5), "tail": ("x", 0.99)}
    )
    expected = [
        (g, *np.nanquantile(values[groups == g], [0.5, 0.99])) for g in set(groups)
    ]
    assert_same_rows(actual_df.collect(), expected)


def test_running_totals_accumulate_across_blocks_and_partitions(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(ordering, "BLOCK_BITS", 3)
    rows = [
        (g, x, x % 7)
        for g, size in (("hot", 400), ("a", 1), ("b", 30))
        for x in range(size)
    ]
    df = table(spark, rows, "g string, x int, n bigint")
    actual_df = ordering.running_totals(df, ["x"], ["n"], ["g"], previous=["x"])

    pdf = pd.DataFrame(rows, columns=["g", "x", "n"])
    counts = pdf.groupby("g").n
    sums = zip(rows, counts.cumsum(), counts.transform("sum"))
    expected = [
        (g, x, n, cum_n, total, x - 1 if x else None)
        for (g, x, n), cum_n, total in sums
    ]
    assert actual_df.columns == ["g", "x", "n", "cum_n", "total_n", "previous_x"]
    assert_same_rows(actual_df.collect(), expected)


def test_rank_categories_ranks_ties_equally_and_nulls_last(spark, as_on_a_cluster):
    expected = [
        *[("a", "x", 5, 1, 12), ("a", "y", 5, 1, 12), ("a", None, 2, 3, 12)],
        *[("a", "z", None, 4, 12), (None, "x", 1, 2, 10), (None, "y", 9, 1, 10)],
    ]
    counts_df = table(
        spark, [row[:3] for row in expected], "g string, name string, n bigint"
    )
    assert_same_rows(
        frames.rank_categories(counts_df, "n", ["g"], "all_n").collect(), expected
    )


def test_row_numbers_are_consecutive_in_sort_order(spark, as_on_a_cluster):
    names = [
        f"{prefix}{n:03}" for prefix in ("Z", "a", "é", "￮", "𝒜") for n in range(40)
    ]
    numbered_df = ordering.with_row_number(
        table(spark, names, "name string"), "serial", ["name"], start=7
    )
    assert dict(numbered_df.collect()) == {
        name: idx for idx, name in enumerate(sorted(names), start=7)
    }


def test_unordered_row_numbers_are_stable_across_actions(spark, as_on_a_cluster):
    numbered_df = ordering.with_row_number(
        table(spark, range(200), "x int", partitions=7), "serial"
    )
    first_result = dict(numbered_df.collect())
    assert sorted(first_result.values()) == list(range(1, 201))
    assert dict(numbered_df.repartition(2).collect()) == first_result


@pytest.mark.parametrize("max_comparisons", [0, 64])
def test_bin_lookup_assigns_boundary_values_to_upper_bin(
    spark, monkeypatch, max_comparisons
):
    monkeypatch.setattr("riskloom.operators.bucketing.MAX_COMPARISONS", max_comparisons)
    values = [-math.inf, -1.0, -0.0, 0.0, 4.999, 5.0, math.inf, math.nan, None]
    lookups = {
        "usual": BinLookup("x", [0.0, 5.0], [1, 2, 3], missing=0),
        "repeated_cut": BinLookup("x", [5.0, 5.0], [1, 2, 3], missing=0),
        "infinite_cut": BinLookup("x", [math.inf], [1, 2], missing=0),
        "no_cut": BinLookup("x", [], [1], missing=0),
    }
    actual_pdf = apply_bin_lookups(
        frames.create_local_df(spark, zip(values), "x double"), lookups, "int"
    ).toPandas()
    assert actual_pdf.usual.tolist() == [1, 1, 2, 2, 2, 3, 3, 0, 0]
    assert actual_pdf.repeated_cut.tolist() == [1, 1, 1, 1, 1, 3, 3, 0, 0]
    assert actual_pdf.infinite_cut.tolist() == [1, 1, 1, 1, 1, 1, 2, 0, 0]
    assert actual_pdf.no_cut.tolist() == [1, 1, 1, 1, 1, 1, 1, 0, 0]


def test_collect_small_raises_when_limit_exceeded(spark):
    assert len(frames.collect_small(spark.range(5), "ids", limit=5)) == 5
    with pytest.raises(TooManyRowsError):
        frames.collect_small(spark.range(6), "ids", limit=5)


def test_broadcast_if_small_respects_size_threshold(spark, monkeypatch):
    def get_join_plan():
        return explain_plan(
            spark.range(500).join(frames.broadcast_if_small(spark.range(100)), "id")
        )

    assert "BroadcastHashJoin" in get_join_plan()
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 1000)
    assert "BroadcastHashJoin" not in get_join_plan()


LOANS = [(loan_id, int(loan_id % 5 == 0)) for loan_id in range(1001)]


def split(spark, rows, partitions=3, **options):
    loans_df = table(spark, rows, "loan_id bigint, bad_loan int", partitions)
    return collect_sorted_rows(sampling.stratified_split(loans_df, **options))


def count_by_split_and_label(rows):
    return Counter((split_name, label) for _, label, split_name in rows)


def test_stratified_split_has_exact_sizes_and_ignores_row_order_and_partitioning(spark):
    rows = split(spark, LOANS)
    assert count_by_split_and_label(rows) == {
        ("test", 1): 60,
        ("test", 0): 241,
        ("train", 1): 141,
        ("train", 0): 559,
    }
    assert rows == split(spark, LOANS[::-1], partitions=8)
    assert (
        450
        < np.mean([loan_id for loan_id, _, split_name in rows if split_name == "test"])
        < 550
    )


def test_stratified_split_seed_changes_assignments_but_not_sizes(spark):
    baseline = split(spark, LOANS)
    reseeded = split(spark, LOANS, seed=1)
    assert baseline != reseeded
    assert count_by_split_and_label(baseline) == count_by_split_and_label(reseeded)


def test_stratified_split_has_exact_sizes_with_duplicate_rows(spark):
    rows = split(spark, [(1, 0)] * 70 + [(2, 1)] * 30)
    assert count_by_split_and_label(rows) == {
        ("test", 0): 21,
        ("test", 1): 9,
        ("train", 0): 49,
        ("train", 1): 21,
    }


@pytest.mark.parametrize(("loans", "held_out"), [(0, 0), (1, 1), (10, 3), (11, 4)])
def test_stratified_split_rounds_test_size_up_in_exact_arithmetic(
    spark, loans, held_out
):
    assert [split_name for *_, split_name in split(spark, LOANS[:loans])].count(
        "test"
    ) == held_out


def test_stratified_split_rejects_out_of_range_test_share(spark):
    with pytest.raises(ValueError, match="test_share"):
        split(spark, LOANS, test_share=30)


def test_exact_sample_has_requested_size_and_is_deterministic_and_unbiased(spark):
    def sample_ids(size, partitions):
        loans_df = table(spark, range(2000), "loan_id bigint", partitions)
        return sorted(
            row.loan_id for row in sampling.exact_sample(loans_df, size).collect()
        )

    loan_ids = sample_ids(500, partitions=2)
    assert len(set(loan_ids)) == len(loan_ids) == 500
    assert loan_ids == sample_ids(500, partitions=7)
    assert 900 < np.mean(loan_ids) < 1100
    assert sample_ids(5000, partitions=2) == list(range(2000))
