"""Tests for ranking metrics, deciles and portfolio reports on small synthetic datasets."""

import math

import numpy as np
import pandas as pd
import pytest

from riskloom.operators import decisions, discrimination, ledger, portfolio
from riskloom.plans.evaluation import evaluate
from riskloom.sources.stages import StageFolder
from riskloom.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    exact_ks,
    explain_plan,
    rank_sum_auc,
    collect_sorted_rows,
    table,
)

PREDICTIONS_SCHEMA = "predicted_proba double, bad_loan int"
SCORES_SCHEMA = "loan_id bigint, credit_score int, bad_loan int"


def test_auc_gini_and_ks_match_known_values(spark):
    rows = [(0.1, 0), (0.4, 0), (0.4, 1), (0.8, 1), (None, 1), (math.nan, 0)]
    curve_df = discrimination.class_curve(table(spark, rows, PREDICTIONS_SCHEMA))
    metrics = discrimination.ranking_metrics(curve_df).first()
    assert (metrics.loans, metrics.auc, metrics.gini) == (4, 0.875, 0.75)
    assert (metrics.ks, metrics.threshold) == (0.5, 0.1)


def test_thinned_roc_curve_preserves_exact_auc(spark, as_on_a_cluster):
    rng = np.random.default_rng(1)
    probas = rng.random(2000).round(3)
    labels = (rng.random(2000) < probas).astype(int)
    curve_df = discrimination.class_curve(
        table(spark, zip(probas, labels), PREDICTIONS_SCHEMA)
    )
    roc_pdf = discrimination.roc_curve(curve_df).toPandas().sort_values(["fpr", "tpr"])
    assert (
        len(roc_pdf)
        < discrimination.roc_curve(curve_df, thin=False).count()
        == len(set(probas)) + 1
    )
    assert np.trapezoid(roc_pdf.tpr, roc_pdf.fpr) == pytest.approx(
        rank_sum_auc(probas, labels)
    )


@pytest.mark.parametrize("loans", [0, 3000])
def test_table_curve_matches_class_curve(spark, as_on_a_cluster, loans):
    rng = np.random.default_rng(3)
    uniform = rng.random(loans // 3)
    probas = np.concatenate([uniform, uniform.round(1), 0.2 + uniform * 1e-12])
    rows = [
        *zip(probas, (rng.random(loans) < probas).astype(int)),
        (None, 1),
        (math.nan, 0),
    ]
    scored_df = table(spark, rows, PREDICTIONS_SCHEMA)
    actual_df = discrimination.table_curve(scored_df, block_loans=30)
    expected_df = discrimination.class_curve(scored_df)
    assert actual_df.dtypes == expected_df.dtypes and collect_sorted_rows(
        actual_df
    ) == collect_sorted_rows(expected_df)


def test_table_curve_balances_narrow_range_across_partitions_in_two_shuffles(
    spark, as_on_a_cluster
):
    exprs = "0.2 + id * 1e-15 AS predicted_proba", "int(id % 2) AS bad_loan"
    curve_df = discrimination.table_curve(
        spark.range(4000).selectExpr(*exprs), block_loans=50
    )
    assert explain_plan(curve_df).count("Exchange hashpartitioning") == 2
    assert "rangepartitioning" not in explain_plan(
        curve_df
    ) and "ExistingRDD" not in explain_plan(curve_df)
    partition_ids = (
        curve_df.selectExpr("*", "spark_partition_id() AS task").toPandas().task
    )
    assert len(partition_ids) == 4000 and partition_ids.value_counts().max() < 1200


def test_ks_curve_threshold_includes_equal_value_and_excludes_next_double(spark):
    rows = [(k / 199, 0) for k in range(200)]
    rows += [(math.nextafter(k / 199, 2), 1) for k in range(199)]
    curve = discrimination.ks_curve(table(spark, rows, PREDICTIONS_SCHEMA)).collect()
    assert [row.good_cdf for row in curve] == [(k + 1) / 200 for k in range(200)]
    assert [row.bad_cdf for row in curve] == [k / 199 for k in range(200)]


@pytest.mark.parametrize(
    "squeeze",
    [lambda x: x, lambda x: x.round(1), lambda x: 0.2 + x * 1e-12, lambda x: x**200],
    ids=["spread", "tied", "crowded", "tiny"],
)
def test_approximate_metrics_stay_within_tolerance(spark, squeeze):
    rng = np.random.default_rng(2)
    probas = rng.random(20_000)
    labels = (rng.random(20_000) < probas).astype(int)
    probas = squeeze(probas)
    scored_df = table(spark, zip(probas, labels), PREDICTIONS_SCHEMA)
    metrics = discrimination.approximate_ranking_metrics(scored_df).first()
    assert (metrics.loans, metrics.defaults) == (20_000, labels.sum())
    assert metrics.auc == pytest.approx(rank_sum_auc(probas, labels), abs=0.001)
    assert metrics.ks == pytest.approx(exact_ks(probas, labels), abs=0.001)


@pytest.mark.parametrize("rows", [[], [(0.1, 0), (0.2, 0)]])
def test_approximate_metrics_are_null_without_both_classes(spark, rows):
    metrics_df = discrimination.approximate_ranking_metrics(
        table(spark, rows, PREDICTIONS_SCHEMA)
    )
    assert collect_sorted_rows(metrics_df) == [(len(rows), 0, None, None, None)]


def test_metric_equal_to_threshold_gets_middle_grade(spark):
    metrics_df = table(
        spark, [(0.30, 2 * 0.8 - 1, 0.70)], "ks double, gini double, auc double"
    )
    ratings = dict(
        discrimination.grade_metrics(metrics_df).drop("metric_value").collect()
    )
    assert ratings == {"ks": "Acceptable", "gini": "Good", "auc": "Good"}


@pytest.mark.parametrize(
    ("loans", "scores"), [(1, 1), (2, 2), (15, 15), (101, 1), (1000, 40)]
)
def test_deciles_match_global_sort(spark, as_on_a_cluster, loans, scores):
    rows = [
        (loan_id, 900 - loan_id * 7 % scores, int(loan_id % 3 == 0))
        for loan_id in range(loans)
    ]
    pdf = pd.DataFrame(rows, columns=["loan", "score", "bad"])
    pdf = pdf.sort_values(["score", "loan"], ascending=[False, True])
    pdf["decile"] = [max(1, -(-10 * idx // max(loans - 1, 1))) for idx in range(loans)]
    expected_pdf = pdf.groupby("decile").agg(
        {"bad": ["size", "sum"], "score": ["min", "max"]}
    )

    deciles = decisions.decile_table(table(spark, rows, SCORES_SCHEMA)).collect()
    assert [row[:5] for row in deciles] == list(expected_pdf.itertuples())
    assert deciles[-1].cum_capture_pct == 100


def test_duplicate_rows_are_distributed_across_deciles(spark):
    deciles = decisions.decile_table(
        table(spark, [(1, 700, 0)] * 15, SCORES_SCHEMA)
    ).collect()
    assert [row.loans for row in deciles] == [2, 1, 2, 1, 2, 1, 1, 2, 1, 2]


def test_cutoff_sweep_accepts_unsorted_and_duplicate_cutoffs(spark):
    scored_df = table(
        spark, [(1, 600, 1), (2, 700, 0), (3, 700, 1), (4, 500, 1)], SCORES_SCHEMA
    )
    sweep = decisions.cutoff_sweep(scored_df, [800, 700, 700]).collect()
    assert sweep == [(700, 2, 1, 50.0, 50.0), (800, 0, 0, 0.0, 0.0)]


def test_score_distribution_includes_max_score_only_when_requested(spark):
    scored_df = table(spark, [(1, 899, 0), (2, 900, 1)], SCORES_SCHEMA)
    assert collect_sorted_rows(portfolio.score_distribution(scored_df)) == [
        ("880-899", 1, 0, 0.0)
    ]
    with_max_df = portfolio.score_distribution(scored_df, include_max=True)
    assert collect_sorted_rows(with_max_df) == [("880-900", 2, 1, 50.0)]


def test_missing_amounts_are_zero_in_kpi_summary_and_null_in_tier_summary(spark):
    scored_df = table(spark, [(1, 600, 1), (2, 701, 0)], SCORES_SCHEMA)
    assert collect_sorted_rows(portfolio.kpi_summary(scored_df)) == [
        (2, 1, 50.0, 650.5, 650.5, 50.0, 0.0, 0.0)
    ]
    assert {
        row.avg_loan_amnt for row in portfolio.risk_tier_summary(scored_df).collect()
    } == {None}


def test_contiguous_income_bands_leave_no_gaps(spark):
    loans_df = table(
        spark, [(49_999.5, 1), (60_000.0, 0)], "annual_inc double, bad_loan int"
    )

    def get_bands(**options):
        return [
            row[0]
            for row in ledger.default_by_income_band(loans_df, **options).collect()
        ]

    assert get_bands() == ["100k+", "50k - 75k"]
    assert get_bands(contiguous=True) == ["25k - 50k", "50k - 75k"]


def test_evaluate_writes_diagnostic_tables(spark, awkward_dir, tmp_path):
    output = StageFolder(spark, str(tmp_path))
    evaluate(read_table(spark, awkward_dir, "scored_loans"), output)
    query_by_table = {
        "ks_curve": "ks_curve",
        "roc_curve": "roc_curve",
        "deciles": "decile_analysis",
    }
    for name, query in query_by_table.items():
        assert_matches_sql(spark.read.parquet(output.path(name)), awkward_dir, query)
