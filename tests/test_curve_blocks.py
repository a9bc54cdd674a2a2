"""Tests for blockwise aggregation of curves and segment metrics on small synthetic datasets."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from riskloom.operators import curve_blocks
from riskloom.operators.curve_blocks import BLOCK, CurveBlocks
from riskloom.operators.discrimination import class_curve, ranking_metrics
from riskloom.operators.frames import melt_text, name_at
from riskloom.operators.validation import metrics_by_segment
from tests.support import collect_sorted_rows, table

LOANS_SCHEMA = (
    "loan_id bigint, grade string, term int, predicted_proba double, bad_loan int"
)


def make_edge_case_loans():
    """Generate loans with nulls, ties, duplicate rows, and invalid probabilities and labels."""
    rng = np.random.default_rng(4)
    edge_values = [None, math.nan, -0.0, 0.0, 5e-324, 1.0, -3.0, math.inf, -math.inf]
    near_ties = [math.nextafter(0.25, 0), math.nextafter(0.25, 1), *[0.25] * 8]
    uniform = rng.random(300)
    probas = [
        *uniform.tolist(),
        *uniform.round(1).tolist(),
        *(edge_values + near_ties) * 25,
    ]
    choices = (["A", "a", "A ", "", None], [36, 60, None], [0, 0, 0, 1, 1, 2, None])
    grades, terms, labels = (
        rng.choice(np.array(values, object), len(probas)) for values in choices
    )
    rows = list(zip(range(len(probas)), grades, terms, probas, labels))
    singleton_segments = [
        (1, "good", 12, 0.3, 0),
        (1, "unknown", 12, 0.7, None),
        (1, "unrated", 12, None, 1),
    ]
    return rows + rows[::7] + singleton_segments


@pytest.mark.parametrize("block_rows", [12, 200, 10_000])
def test_refined_block_curve_matches_class_curve(
    spark, as_on_a_cluster, monkeypatch, block_rows
):
    monkeypatch.setattr(curve_blocks, "BLOCK_LOANS", block_rows)
    scored_df = table(spark, make_edge_case_loans(), LOANS_SCHEMA)
    group_cols = ["grade", "term"]
    blocks = CurveBlocks(scored_df, copies=1)
    actual_df = blocks.refine(
        class_curve(blocks.loans, group_cols, BLOCK), blocks.gathered(), group_cols
    )
    expected_df = class_curve(scored_df, group_cols).drop(
        "previous_goods", "previous_bads"
    )
    assert actual_df.dtypes == expected_df.dtypes and collect_sorted_rows(
        actual_df
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("block_rows", [40, 10_000])
@pytest.mark.parametrize(
    "rows",
    [
        make_edge_case_loans(),
        [],
        [(1, "A", 36, None, 0), (2, "A", 36, math.nan, 1)] * 50,
        [(1, "A", 36, 0.5, 0), (2, "A", None, 0.5, 1)] * 50,
    ],
    ids=["odd", "empty", "unrated", "all tied"],
)
def test_segment_metrics_are_independent_of_block_size(
    spark, monkeypatch, rows, block_rows
):
    monkeypatch.setattr(curve_blocks, "BLOCK_LOANS", block_rows)
    scored_df = table(spark, rows, LOANS_SCHEMA)
    dimensions = ["grade", "term"]
    group_cols = ["position", "value"]
    melted_df = melt_text(
        scored_df, dimensions, ["predicted_proba", "bad_loan"]
    ).dropna(subset="value")
    expected_df = ranking_metrics(
        class_curve(melted_df, group_cols), group_cols
    ).select(name_at(dimensions), "value", "loans", "defaults", "auc", "gini", "ks")
    assert collect_sorted_rows(
        metrics_by_segment(scored_df, dimensions)
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("loans", [2000, 8000])
def test_partition_sizes_stay_bounded_with_skewed_narrow_range_scores(
    spark, monkeypatch, loans
):
    monkeypatch.setattr(curve_blocks, "BLOCK_LOANS", 400)
    proba_expr = "0.2 + IF(id % 3 = 0, 999, id) * 1e-15 AS predicted_proba"
    gathered_df = CurveBlocks(
        spark.range(loans).selectExpr(proba_expr), copies=4
    ).gathered()
    partition_sizes = Counter(gathered_df.select(spark_partition_id()).collect())
    assert (
        loans * 0.6 < partition_sizes.total() < loans * 2 / 3
        and max(partition_sizes.values()) <= 150
    )
