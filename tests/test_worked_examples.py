"""Tests for reports on small synthetic loan datasets, with hand-calculated expected values."""

from datetime import datetime
from decimal import Decimal
from math import log

import pytest

from riskloom.operators import (
    challenging,
    constraints,
    explaining,
    history,
    ledger,
    portfolio,
    validation,
    woe,
)
from riskloom.operators.bins import FeatureBins
from riskloom.operators.logistic import LogisticModel
from riskloom.operators.scorecard import Scorecard, ScoreScale
from tests.support import assert_same_rows, collect_sorted_rows, table

TERM_BINS = FeatureBins("term", (48.0,), (1.0, -1.0))
DTI_BINS = FeatureBins("dti", (20.0,), (0.5, -0.5))
JAN = datetime(2020, 1, 15)
FEB = datetime(2020, 2, 15)


def assert_df_rows(df, *expected):
    assert_same_rows(df.collect(), expected)


@pytest.fixture
def loans(spark):
    """Four good and four bad loans; short terms have 3 good and 1 bad. `dti` has zero overall IV."""
    rows = [
        (1, 36, 10.0, "A", 0, 0.1, 820),
        (2, 36, 30.0, "A", 0, 0.2, 700),
        (3, 36, 10.0, "B", 0, 0.3, 680),
        (4, 36, 30.0, "A", 1, 0.4, 660),
        (5, 60, 30.0, "B", 0, 0.6, 640),
        (6, 60, 10.0, "B", 1, 0.6, 620),
        (7, 60, 30.0, "B", 1, 0.8, 500),
        (8, 60, 10.0, None, 1, 1.0, 300),
    ]
    ddl = """loan_id bigint, term int, dti double, grade string, bad_loan int,
        predicted_proba double, credit_score int"""
    return table(spark, rows, ddl)


@pytest.fixture
def scores(spark):
    """Score history with a late-arriving January score (loan 1) and a February retry (loan 2)."""
    rows = [(1, 1, 650, FEB), (2, 2, 700, FEB), (3, 2, 710, FEB), (4, 3, 810, None)]
    ddl = "score_id bigint, loan_id bigint, credit_score int, scored_at timestamp_ntz"
    return table(spark, [*rows, (5, 1, 700, JAN)], ddl).selectExpr(
        "*", "0.25 AS predicted_proba"
    )


@pytest.mark.parametrize(
    ("booked", "running", "psi", "verdict"),
    [
        ([36, 60], [36, 36, 60, 60], 0.0, "Stable"),
        ([36, 60], [36, 36, 60], log(2) / 6, "Moving"),
        ([36], [60], 2 * 0.9999 * log(10_000), "Shifted"),
        ([36], [36, None], 0.5 * log(2) + 0.4999 * log(5000), "Shifted"),
        ([36, 60], [], None, None),
        ([], [36], None, None),
    ],
)
def test_feature_drift(spark, booked, running, psi, verdict):
    populations = (table(spark, terms, "term int") for terms in (booked, running))
    assert_df_rows(
        validation.feature_drift(*populations, [TERM_BINS]), ("term", psi, verdict)
    )


def test_binning_table(loans):
    js = (0.75 * log(1.5) + 0.25 * log(0.5)) / 2
    assert_df_rows(
        woe.binning_table(loans, [TERM_BINS]),
        ("term", "1", None, 48.0, 4, 3, 1, 0.5, 0.25, log(3), log(3) / 2, js),
        ("term", "2", 48.0, None, 4, 1, 3, 0.5, 0.75, -log(3), log(3) / 2, js),
        ("term", "Missing", None, None, 0, 0, 0, 0.0, 0.0, 0.0, 0.0, 0.0),
        ("term", "Totals", None, None, 8, 4, 4, 1.0, 0.5, None, log(3), 2 * js),
    )


def test_top_feature_bins(loans):
    top_bins = woe.top_feature_bins(loans, [DTI_BINS, TERM_BINS], top=1)
    assert_df_rows(
        top_bins, ("term", 1, 1, log(3), 4, log(3)), ("term", 2, 1, log(3), 4, -log(3))
    )


def test_category_woe(loans):
    iv = log(2) / 4
    assert_df_rows(
        woe.category_woe(loans, ["grade"]),
        ("grade", "A", 2, 1, log(2), iv, iv),
        ("grade", "B", 2, 2, 0.0, 0.0, iv),
        ("grade", None, 0, 1, 0.0, 0.0, iv),
    )


def test_iv_by_group(loans):
    iv = 2 / 3 * log(3)
    assert_df_rows(
        woe.iv_by_group(loans, [DTI_BINS], ["term"]),
        ("dti", 36, 4, 1, iv),
        ("dti", 60, 4, 3, iv),
    )


def test_decline_reasons(spark):
    # One unit of WoE doubles the odds (20 points); a loan with all-zero WoE scores 660.
    model = LogisticModel({"term_woe": -log(2), "dti_woe": -log(2)}, log(19 / 8))
    scorecard = Scorecard((TERM_BINS, DTI_BINS), model, ScoreScale(300.0, 900.0))
    rows = [(1, 36, 30.0), (2, 60, 10.0), (3, 60, 30.0), (4, 60, None)]
    applications = table(spark, rows, "loan_id int, term int, dti double")
    assert_df_rows(
        explaining.decline_reasons(applications, scorecard),
        (2, 650, 1, "term", 40.0),
        (3, 630, 1, "term", 40.0),
        (3, 630, 2, "dti", 20.0),
        (4, 640, 1, "term", 40.0),
        (4, 640, 2, "dti", 10.0),
    )


def test_calibration(loans):
    assert_df_rows(
        validation.calibration_table(loans.filter("loan_id > 1"), groups=2),
        (1, 0.2, 0.4, 3, 1, 0.3, 1 / 3, 0.1 / 0.61**0.5, 0.49 / 3),
        (2, 0.6, 1.0, 4, 3, 0.75, 0.75, 0.0, 0.14),
    )


def test_metrics_by_segment(loans):
    assert_df_rows(
        validation.metrics_by_segment(loans, ["grade"]),
        ("grade", "A", 3, 1, 1.0, 1.0, 1.0),
        ("grade", "B", 4, 2, 0.875, 0.75, 0.5),
    )


def test_challenger_vs_incumbent_metrics_and_swap_sets(spark, loans):
    rows = [(3, 0.9, JAN), (3, 0.1, FEB), (4, 0.7, JAN), (4, 7.0, FEB), (5, 0.2, None)]
    ddl = "loan_id bigint, predicted_proba double, predicted_at timestamp_ntz"
    paired = challenging.paired_predictions(
        loans, table(spark, [*rows, (7, 0.8, JAN)], ddl)
    )
    assert_df_rows(
        challenging.compare_models(paired),
        ("incumbent", 4, 2, 0.525, 0.75, 0.5, 0.5),
        ("challenger", 4, 2, 0.45, 1.0, 1.0, 1.0),
    )
    assert_df_rows(
        challenging.swap_sets(paired),
        ("still approved", 1, 0, 0.0),
        ("swapped out", 1, 1, 1.0),
        ("swapped in", 1, 0, 0.0),
        ("still declined", 1, 1, 1.0),
    )


def test_latest_scores_and_tier_migration(loans, scores):
    loans_with_scores = history.attach_scores(
        loans.filter("loan_id < 5").select("loan_id"), scores
    )
    latest_scores = loans_with_scores.select("loan_id", "credit_score", "times_scored")
    assert_df_rows(latest_scores, (1, 650, 2), (2, 710, 2), (3, 810, 1), (4, None, 0))
    assert_df_rows(
        history.tier_migration(scores),
        ("Near Prime", "Subprime", 1, 0.5, -50.0),
        ("Near Prime", "Near Prime", 1, 0.5, 10.0),
    )


def test_score_stability(loans, scores):
    february_psi = (2 / 3 - 3 / 8) * log(16 / 9) + (1 / 3 - 1 / 4) * log(4 / 3)
    assert_df_rows(
        history.score_stability(scores, loans),
        ("2020-01", 1, 700.0, 5 / 8 * log(8 / 3)),
        ("2020-02", 3, 2060 / 3, february_psi),
    )


def test_sliced_measures_distinguishes_null_group_from_grand_total(loans):
    assert_df_rows(
        portfolio.sliced_measures(loans, ["grade"]),
        (0, "A", 3, 1, 3, 1 / 3, 1.0, 2180 / 3, 0.7 / 3),
        (0, "B", 4, 2, 1, 0.5, 0.25, 610.0, 0.575),
        (0, None, 1, 1, 0, 1.0, 0.0, 300.0, 1.0),
        (1, None, 8, 4, 4, 0.5, 0.5, 615.0, 0.5),
    )


def test_segment_risk(loans):
    segments = loans.selectExpr(
        "*",
        "'RENT' AS home_ownership",
        "string(NULL) AS emp_length",
        "term * 1e3 AS annual_inc",
    )
    assert_df_rows(
        portfolio.segment_risk(segments),
        ("RENT", None, "25k - 50k", 4, 1, 0.25, 1.0, 715.0),
        ("RENT", None, "50k - 75k", 4, 3, 0.75, 0.0, 515.0),
    )


def test_dashboard_reports_match_for_loan_level_and_preaggregated_input(loans):
    loans_with_amounts = loans.selectExpr(
        "*", "IF(loan_id < 8, loan_id * 1e3, NULL) AS loan_amnt"
    )
    for source in (
        loans_with_amounts,
        portfolio.aggregate_by_score(loans_with_amounts, ["grade", "term"]),
    ):
        assert_df_rows(
            portfolio.kpi_summary(source), (8, 4, 50.0, 615.0, 650.0, 50.0, 4000.0, 0.0)
        )
        assert_df_rows(
            portfolio.grade_analysis(source),
            ("A", 3, 1, 727.0, None, 7000 / 3, 33.33),
            ("B", 4, 2, 610.0, None, 5250.0, 50.0),
        )


def test_tier_concentration(scores):
    assert_df_rows(
        ledger.tier_concentration(scores),
        ("Super Prime", 1, Decimal(20), 1),
        ("Near Prime", 3, Decimal(60), 2),
        ("Subprime", 1, Decimal(20), 3),
    )


def test_constraint_audit(spark, loans):
    rows = [
        (1, "A", 999_999.994),
        (1, "AAA", 999_999.995),
        (None, "AA", None),
        (2, None, 1.0),
    ]
    raw = table(spark, rows, "loan_id bigint, grade string, dti double")
    rows = [(1, 1.0), (9, 1.5), (9, float("nan")), (None, None)]
    predictions = table(spark, rows, "loan_id bigint, predicted_proba double")
    assert_df_rows(
        constraints.constraint_audit(raw, predictions, loans),
        ("raw_loans", "loan_id", "not_null", 1),
        ("raw_loans", "loan_id", "unique", 2),
        ("raw_loans", "grade", "width", 1),
        ("raw_loans", "dti", "range", 1),
        ("model_predictions", "loan_id", "not_null", 1),
        ("model_predictions", "loan_id", "foreign_key", 2),
        ("model_predictions", "predicted_proba", "not_null", 2),
        ("model_predictions", "predicted_proba", "range", 1),
    )


def test_scored_sample_has_exact_size_and_is_uniform_and_deterministic(spark):
    scored = spark.range(5000).selectExpr(
        "id AS loan_id", "int(300 + id % 601) AS credit_score"
    )
    sample = portfolio.scored_sample(scored, size=1000).select(scored.columns)
    sampled_rows = collect_sorted_rows(sample)
    assert len(set(sampled_rows)) == len(sampled_rows) == 1000 and set(
        sampled_rows
    ) < set(collect_sorted_rows(scored))
    assert 430 < sum(loan_id < 2500 for loan_id, _ in sampled_rows) < 570
    assert (
        collect_sorted_rows(
            portfolio.scored_sample(scored.repartition(7), 1000)[scored.columns]
        )
        == sampled_rows
    )
