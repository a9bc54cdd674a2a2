"""Test training run reports against pandas calculations on the run's saved tables."""

import math
import shutil
from decimal import Decimal

import numpy as np
import pytest

from riskloom import policy
from riskloom.plans.training import TrainingRun, TrainingSettings
from riskloom.queries import modelling, training
from riskloom.sources.models import load_model, read_scorecard
from riskloom.sources.tables import read_table, table_path
from tests.support import (
    exact_ks,
    fit_logistic_newton,
    predict_proba,
    rank_sum_auc,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return str(tmp_path_factory.mktemp("reported"))


@pytest.fixture(scope="module")
def holdout(spark, data_dir, folder):
    return (
        training.trained_model_holdout(spark, data_dir, folder)
        .toPandas()
        .set_index("label")
    )


@pytest.fixture(scope="module")
def run(spark, folder, holdout):
    return TrainingRun(spark, folder)


@pytest.fixture(scope="module")
def scored(run):
    return run.table("scored").toPandas()


def build_woe_matrix(run, loans, features):
    bins_by_feature = {bins.feature: bins for bins in run.binned()}
    columns = []
    for name in features:
        bin_indices = np.searchsorted(
            bins_by_feature[name].cuts, loans[name], side="right"
        )
        columns.append(
            np.where(
                loans[name].isna(), 0, np.take(bins_by_feature[name].woes, bin_indices)
            )
        )
    return np.column_stack(columns)


def test_saved_split_matches_split_used_for_training(run, scored):
    assert (scored.split == "test").sum() == math.ceil(3 * len(scored) / 10)
    x = build_woe_matrix(run, scored, run.model().information_values)
    is_train = scored.split == "train"
    weights = fit_logistic_newton(x[is_train], scored.bad_loan[is_train])
    assert scored.predicted_proba.to_numpy() == pytest.approx(
        predict_proba(weights, x), abs=1e-9
    )


def test_holdout_report_evaluates_saved_test_split(holdout, scored):
    test_loans = scored[scored.split == "test"]
    predicted_bad = test_loans.predicted_proba > 0.5
    is_bad = test_loans.bad_loan == 1
    charged_off = holdout.loc["Charged Off"]
    assert (charged_off.support, holdout.support["accuracy"]) == (
        is_bad.sum(),
        len(test_loans),
    )
    assert charged_off.predicted_charged_off == (predicted_bad & is_bad).sum()
    assert charged_off.precision == pytest.approx(is_bad[predicted_bad].mean())
    assert (
        holdout.predicted_fully_paid["Fully Paid"] == (~predicted_bad & ~is_bad).sum()
    )
    assert holdout.predicted_fully_paid.isna().sum() == 3
    assert holdout.auc.tolist() == pytest.approx(
        [rank_sum_auc(test_loans.predicted_proba, is_bad)] * 5
    )


def test_binning_table_counts_loans_per_fitted_bin(
    spark, data_dir, folder, run, scored
):
    stamp = run.folder.require("woe").stamp
    table = training.trained_binning_table(spark, data_dir, folder).toPandas()
    assert run.folder.require("woe").stamp == stamp

    totals = table[table.bin_label == "Totals"].sort_values("iv_rank")
    assert totals.iv_rank.tolist() == list(range(1, len(run.binned()) + 1))
    assert totals.iv.tolist() == pytest.approx(
        sorted((b.iv for b in run.binned()), reverse=True)
    )
    assert set(totals.loans) == {len(scored)} and totals.lo.isna().all()
    bins = table[table.bin_label.str.isdigit()].fillna(
        {"lo": -math.inf, "hi": math.inf}
    )
    for row in bins.itertuples():
        bin_loans = scored[
            scored[row.feature].between(row.lo, row.hi, inclusive="left")
        ]
        assert (row.loans, row.bads) == (len(bin_loans), bin_loans.bad_loan.sum())


def test_woe_correlations_of_selected_features_match_numpy(
    spark, data_dir, folder, run, scored
):
    actual = training.trained_woe_correlation(spark, data_dir, folder).collect()
    cuts = {bins.feature: list(bins.cuts) for bins in run.model().scorecard.bins}
    assert len(actual) == len(cuts) ** 2
    for a, b, cuts_a, cuts_b, pairs, correlation in actual:
        assert (cuts_a, cuts_b, pairs) == (cuts[a], cuts[b], len(scored))
        assert correlation == pytest.approx(
            np.corrcoef(build_woe_matrix(run, scored, [a, b]).T)[0, 1]
        )


def test_iv_floor_sweep_trains_and_evaluates_each_model_on_saved_split(
    spark, data_dir, folder, run, scored, holdout
):
    actual = {
        row[:2]: row
        for row in training.iv_floor_sweep(spark, data_dir, folder).collect()
    }
    assert len(actual) == 8
    assert actual["all", Decimal("0.10")].auc == pytest.approx(holdout.auc.iloc[0])
    is_train = scored.split == "train"
    labels = scored.bad_loan
    for (feature_pool, iv_floor), row in actual.items():
        excluded_features = (
            policy.REPAYMENT_COLUMNS if feature_pool == "origination" else ()
        )
        candidate_features = [
            bins.feature for bins in run.binned() if bins.iv > iv_floor
        ]
        assert row.features == [
            name for name in candidate_features if name not in excluded_features
        ]
        assert row.test_loans == (~is_train).sum()
        if not row.features:
            assert (row.auc, row.gini, row.ks) == (None, None, None)
            continue
        x = build_woe_matrix(run, scored, row.features)
        p = predict_proba(
            fit_logistic_newton(x[is_train], labels[is_train]), x[~is_train]
        )
        expected = rank_sum_auc(p, labels[~is_train]), exact_ks(
            p, labels[~is_train], np.arange(200) / 199
        )
        assert (row.auc, row.ks) == pytest.approx(expected, abs=1e-5)
    saved = spark.read.parquet(run.folder.path("iv_floor_sweep")).select(
        "term", "coefficient"
    )
    assert saved.count() == sum(len(row.features) + 1 for row in actual.values())


def test_exported_scorecard_reproduces_run_scores(spark, data_dir, folder, run):
    for _ in range(2):
        exported = training.export_trained_model(spark, data_dir, folder).toPandas()
    assert set(exported.param[exported.bin_no == 0]) == {
        "intercept",
        "raw_min",
        "raw_max",
    }
    assert (
        exported.lo[exported.bin_no == 1].isna().all()
        and not exported.duplicated().any()
    )

    score_columns = ["loan_id", "credit_score"]
    rescored = read_scorecard(spark, folder).score(run.table("features"))
    assert collect_sorted_rows(rescored.select(score_columns)) == collect_sorted_rows(
        run.table("scored").select(score_columns)
    )

    # The loan table lacks the derived features selected during training.
    shutil.copy(table_path(data_dir, "loan_applications"), folder)
    scored_loans = modelling.score_with_saved_model(spark, folder).where(
        "credit_score >= 300"
    )
    assert (
        scored_loans.count() == read_table(spark, folder, "loan_applications").count()
    )


def test_direct_and_staged_training_fit_same_origination_model(
    spark, data_dir, tmp_path
):
    modelling.train_then_score_open_loans(spark, data_dir, str(tmp_path / "direct"))
    direct = load_model(spark, str(tmp_path / "direct" / "model.json")).scorecard
    run = TrainingRun(
        spark, str(tmp_path / "run"), TrainingSettings(policy.ORIGINATION_FEATURES)
    )
    run.clean(read_table(spark, data_dir, "raw_loans"))
    run.complete_stages()
    staged = run.model().scorecard
    assert direct.bins == staged.bins
    assert direct.model.coefficients == pytest.approx(
        staged.model.coefficients, abs=1e-9
    )


def test_origination_scorecard_saves_feature_ivs_and_coefficients(
    spark, tiny_dir, tmp_path
):
    modelling.origination_scorecard(spark, tiny_dir, str(tmp_path))
    model = load_model(spark, str(tmp_path / "model.json"))
    *features, intercept = spark.read.parquet(str(tmp_path / "coefficients")).collect()
    assert {row.feature: row.iv for row in features} == model.information_values
    logistic_model = model.scorecard.model
    assert [row.coefficient for row in features] == sorted(
        logistic_model.coefficients.values()
    )
    assert intercept == ("intercept", logistic_model.intercept, None)
