"""Tests for the five-stage training run: outputs, reproducibility and recovery."""

import math
import re
import shutil
from pathlib import Path

import numpy as np
import pytest

from riskloom import policy
from riskloom.errors import MissingInputError
from riskloom.operators.cleaning import closed_loans
from riskloom.plans.training import STAGES, TrainingRun, TrainingSettings
from riskloom.queries import training
from riskloom.sources.models import load_model
from riskloom.sources.tables import read_table
from tests.support import (
    get_trend_pattern,
    exact_ks,
    rank_sum_auc,
    collect_sorted_rows,
    run_reference_sql,
)

SCORE_COLUMNS = ["loan_id", "predicted_proba", "credit_score", "risk_tier"]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("run")


@pytest.fixture(scope="module")
def summary(spark, data_dir, folder):
    return training.train_score_evaluate(spark, data_dir, str(folder)).first()


@pytest.fixture(scope="module")
def run(spark, folder, summary):
    return TrainingRun(spark, str(folder))


@pytest.fixture
def partial_run(spark, run, tmp_path):
    """Return a factory that copies the given stages of the completed run into a new run."""

    def make_partial_run(*stages):
        for stage in stages:
            shutil.copytree(run.folder.path(stage), tmp_path / stage)
        return TrainingRun(spark, str(tmp_path))

    return make_partial_run


def test_summary_matches_scored_table(run, summary, data_dir):
    closed = run_reference_sql(data_dir, "closed_loans")
    scored = run.table("scored").toPandas()
    probabilities = scored.predicted_proba
    labels = scored.bad_loan
    auc = rank_sum_auc(probabilities, labels)
    assert summary.asDict() == {
        "loans": len(closed),
        "defaults": closed.bad_loan.sum(),
        "test_loans": math.ceil(3 * len(closed) / 10),
        "features_kept": run.iv_summary().count(),
        "min_score": 300,
        "max_score": 900,
        "ks": pytest.approx(exact_ks(probabilities, labels, np.arange(200) / 199)),
        "auc": pytest.approx(auc),
        "gini": pytest.approx(2 * auc - 1),
        "approval_rate_pct": pytest.approx(100 * (scored.credit_score >= 660).mean()),
    }
    assert auc > rank_sum_auc(-scored.last_pymnt_amnt, labels) - 0.02


def test_writes_all_outputs(spark, run, folder):
    diagnostics = {
        "iv_summary",
        "ks_curve",
        "roc_curve",
        "deciles",
        "metrics",
        "model.json",
    }
    assert {path.name for path in folder.glob("[a-z]*")} == {*STAGES, *diagnostics}
    assert "out_prncp" not in run.table("cleaned").columns
    assert {*run.table("features").columns, *SCORE_COLUMNS} <= set(
        run.table("scored").columns
    )

    ivs = dict(spark.read.parquet(run.folder.path("iv_summary")).collect())
    assert list(ivs.values()) == sorted(ivs.values(), reverse=True)
    assert run.table("woe").columns == [
        "loan_id",
        *(f"{name}_woe" for name in ivs),
        "bad_loan",
    ]


def test_saved_model_reproduces_scores_from_raw_loans(spark, run, data_dir):
    model = load_model(spark, run.folder.path("model.json"))
    rescored = model.score(closed_loans(read_table(spark, data_dir, "raw_loans")))
    assert collect_sorted_rows(rescored.select(SCORE_COLUMNS)) == collect_sorted_rows(
        run.table("scored").select(SCORE_COLUMNS)
    )


def test_shuffled_csv_input_with_csv_stages_produces_same_summary(
    spark, data_dir, summary, tmp_path
):
    raw = (
        read_table(spark, data_dir, "raw_loans")
        .toPandas()
        .sample(frac=1, random_state=0)
    )
    raw.to_csv(tmp_path / "loans.csv", index=False)
    run = TrainingRun(spark, str(tmp_path / "run"), TrainingSettings(file_format="csv"))
    assert run.run(
        str(tmp_path / "loans.csv"), multiline=True
    ).first() == pytest.approx(summary)


def test_recovery_reproduces_tables_without_rewriting_completed_stages(
    run, partial_run
):
    interrupted_run = partial_run("cleaned", "features")
    interrupted_run.folder.save("woe", run.table("woe").limit(10))
    features_dir = Path(interrupted_run.folder.path("features"))
    mtimes_before = {path: path.stat().st_mtime_ns for path in features_dir.iterdir()}

    audit = {stage: rest for stage, *rest in interrupted_run.recover().collect()}
    loans = run.table("cleaned").toPandas()
    counts = [len(loans), loans.loan_id.nunique(), loans.bad_loan.sum()]
    assert audit == {
        stage: [stage in ("cleaned", "features"), *counts] for stage in STAGES
    }
    assert mtimes_before == {
        path: path.stat().st_mtime_ns for path in features_dir.iterdir()
    }
    for stage in ("woe", "scored"):
        assert collect_sorted_rows(interrupted_run.table(stage)) == collect_sorted_rows(
            run.table(stage)
        )


def test_rebuilding_stage_overwrites_it_and_invalidates_downstream_stages(
    run, partial_run
):
    copied_run = partial_run(*STAGES)
    assert copied_run.finished_stages() == list(STAGES)
    assert copied_run.engineer().count() == run.table("features").count()
    assert copied_run.finished_stages() == ["cleaned", "features"]
    with pytest.raises(MissingInputError, match="'woe' stage"):
        copied_run.model()


def test_scores_are_added_to_woe_rows_when_features_stage_is_missing(run, partial_run):
    scored = partial_run("woe").score()
    assert set(run.table("woe").columns) < set(scored.columns)
    assert collect_sorted_rows(scored.select(SCORE_COLUMNS)) == collect_sorted_rows(
        run.table("scored").select(SCORE_COLUMNS)
    )


@pytest.mark.parametrize(
    ("step", "needed"),
    [*zip(["engineer", "encode", "score", "evaluate"], STAGES), ("resume", "cleaned")],
)
def test_missing_input_error_names_required_stage(partial_run, step, needed):
    with pytest.raises(MissingInputError, match=f"'{needed}' stage"):
        getattr(partial_run(), step)()


def test_cleaning_and_feature_engineering_without_fico_columns(
    spark, tiny_dir, partial_run
):
    run = partial_run()
    run.clean(
        read_table(spark, tiny_dir, "raw_loans").drop(
            "fico_range_low", "fico_range_high"
        )
    )
    columns = run.engineer().columns
    assert "loan_to_income" in columns and "fico_midpoint" not in columns


@pytest.mark.parametrize("source", ["data_dir", "awkward_dir"])
def test_fitted_bins_meet_size_trend_and_iv_requirements(request, spark, source):
    data_dir = request.getfixturevalue(source)
    loans = run_reference_sql(data_dir, "feature_stage")
    total_goods, total_bads = np.bincount(loans.bad_loan)

    def compute_bin_stats(df, cuts):
        bin_indices = np.searchsorted(cuts, df.x, side="right")
        goods = np.bincount(bin_indices, 1 - df.bad_loan)
        bads = np.bincount(bin_indices, df.bad_loan)
        has_both_classes = (goods > 0) & (bads > 0)
        p_good = goods[has_both_classes] / total_goods
        p_bad = bads[has_both_classes] / total_bads
        return (
            goods,
            bads,
            np.log(p_good / p_bad),
            np.sum((p_good - p_bad) * np.log(p_good / p_bad)),
        )

    result = training.woe_encode_and_select(spark, data_dir).collect()
    non_constant_features = {
        name for name in policy.CANDIDATE_FEATURES if loans[name].nunique() > 1
    }
    assert {row.feature for row in result} == non_constant_features
    for row in result:
        feature_df = loans.assign(x=loans[row.feature])
        non_null_df = feature_df[feature_df.x.notna()]
        goods, bads, woes, iv = compute_bin_stats(non_null_df, row.cuts)
        assert row.non_null == len(non_null_df)
        assert (goods + bads).min() >= 0.05 * len(non_null_df)
        assert re.fullmatch("u*d*|d*u*", get_trend_pattern(goods, bads))
        assert row.woes == pytest.approx(woes)
        assert row.iv == pytest.approx(
            iv + compute_bin_stats(feature_df[feature_df.x.isna()], [])[-1]
        )
        assert row.kept == (row.iv > 0.10)
        quartiles = non_null_df.x.quantile([0.25, 0.5, 0.75])
        best_single_cut_iv = max(
            compute_bin_stats(non_null_df, [cut])[-1] for cut in quartiles
        )
        assert row.iv >= 0.75 * min(best_single_cut_iv, 0.5) - 0.05


@pytest.mark.parametrize("level", [policy.DTI_CAP_QUANTILE, 0.8])
def test_dti_cap_uses_resumed_run_settings(spark, partial_run, level):
    interrupted_run = partial_run("cleaned")
    resumed_run = TrainingRun(
        spark, interrupted_run.folder.path(""), TrainingSettings(cap_quantile=level)
    )
    uncapped_dti, capped_dti = (
        df.toPandas().dti
        for df in (interrupted_run.table("cleaned"), resumed_run.engineer())
    )
    assert capped_dti.max() == pytest.approx(uncapped_dti.quantile(level))
