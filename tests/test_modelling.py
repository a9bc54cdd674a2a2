"""Test fitted models against Newton's method in NumPy and check their behaviour on holdout data."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from riskloom import policy
from riskloom.errors import MissingInputError
from riskloom.operators.cleaning import open_loans
from riskloom.operators.logistic import count_patterns, fit_logistic
from riskloom.queries import modelling
from riskloom.sources.models import load_model, read_scorecard, save_model
from riskloom.sources.tables import read_table
from tests import datasets
from tests.support import (
    fit_logistic_newton,
    predict_proba,
    rank_sum_auc,
    scaled_scores,
    run_reference_sql,
    table,
)

WOE_COLUMNS = [f"{name}_woe" for name in policy.SCORECARD_FEATURES]


@pytest.fixture(scope="module")
def encoded(data_dir):
    return run_reference_sql(data_dir, "woe_encode").set_index("loan_id").sort_index()


@pytest.fixture(scope="module")
def scored(spark, data_dir):
    return to_pandas_by_loan_id(modelling.build_scorecard(spark, data_dir))


@pytest.fixture(scope="module")
def originated(spark, data_dir):
    return to_pandas_by_loan_id(modelling.origination_scorecard(spark, data_dir))


def to_pandas_by_loan_id(df):
    return df.toPandas().set_index("loan_id").sort_index()


def fit_model_weights(spark, rows):
    loans = table(spark, rows, "a double, b double, bad_loan int")
    model = fit_logistic(count_patterns(loans, loans.columns), ["a", "b"])
    return [model.intercept, *model.coefficients.values()]


def test_fit_has_unique_optimum_with_separable_classes_and_duplicate_columns(spark):
    rows = [(x, x, int(x > 0)) for x in np.linspace(-2, 3, 50)]
    expected = fit_logistic_newton([row[:2] for row in rows], [row[2] for row in rows])
    assert fit_model_weights(spark, rows) == pytest.approx(expected, abs=1e-9)


def test_constant_columns_produce_intercept_only_model(spark):
    rows = [(0.5, 0.0, 0)] * 3 + [(0.5, 0.0, 1)]
    assert fit_model_weights(spark, rows) == pytest.approx([math.log(1 / 3), 0, 0])


def test_coefficients_minimise_penalised_loss(spark, data_dir, encoded):
    weights = fit_logistic_newton(encoded[WOE_COLUMNS], encoded.bad_loan)
    expected = dict(zip(["intercept", *policy.SCORECARD_FEATURES], weights))
    actual = dict(modelling.logistic_coefficients(spark, data_dir).collect())
    assert actual == pytest.approx(expected, abs=1e-9)


def test_coefficients_are_empty_without_defaults(spark, no_defaults_dir):
    assert modelling.logistic_coefficients(spark, no_defaults_dir).isEmpty()


def test_scorecard_is_fitted_on_train_split_and_scaled_on_all_loans(scored, encoded):
    train_loans = encoded[scored.split == "train"]
    expected = predict_proba(
        fit_logistic_newton(train_loans[WOE_COLUMNS], train_loans.bad_loan),
        encoded[WOE_COLUMNS],
    )
    assert len(scored) - len(train_loans) == math.ceil(3 * len(encoded) / 10)
    assert scored.predicted_proba.to_numpy() == pytest.approx(expected, abs=1e-9)
    assert (scored.credit_score == scaled_scores(scored.predicted_proba).round()).all()


def test_stratified_split_matches_scorecard_split(spark, data_dir, scored):
    assert to_pandas_by_loan_id(
        modelling.stratified_split(spark, data_dir)
    ).split.equals(scored.split)


def test_holdout_evaluation_matches_scored_loans(spark, data_dir, scored):
    actual = {
        row.split: row[1:]
        for row in modelling.holdout_evaluation(spark, data_dir).collect()
    }
    assert set(actual) == {"train", "test"}
    for split, split_loans in scored.groupby("split"):
        predicted_bad = split_loans.predicted_proba > 0.5
        is_bad = split_loans.bad_loan == 1
        masks = (
            is_bad,
            predicted_bad & is_bad,
            predicted_bad & ~is_bad,
            ~predicted_bad & ~is_bad,
            ~predicted_bad & is_bad,
        )
        auc = rank_sum_auc(split_loans.predicted_proba, is_bad)
        assert actual[split] == pytest.approx((len(split_loans), *map(sum, masks), auc))


def test_holdout_report_covers_only_test_split(spark, data_dir, scored):
    report = (
        modelling.holdout_classification_report(spark, data_dir)
        .toPandas()
        .set_index("label")
    )
    test_loans = scored[scored.split == "test"]
    predicted_bad = test_loans.predicted_proba > 0.5
    assert report.support["accuracy"] == len(test_loans)
    assert report.f1["accuracy"] == pytest.approx(
        (predicted_bad == test_loans.bad_loan).mean()
    )
    assert report.precision["Charged Off"] == pytest.approx(
        test_loans.bad_loan[predicted_bad].mean()
    )


def test_cross_validation_uses_out_of_fold_predictions(spark, data_dir, encoded):
    loans = read_table(spark, data_dir, "loan_applications")
    folds = to_pandas_by_loan_id(
        loans.selectExpr("loan_id", "pmod(xxhash64(42, loan_id), 5) + 1 AS fold")
    ).fold
    actual = modelling.cross_validation(spark, data_dir).collect()
    assert sum(row.loans for row in actual) == len(encoded)
    for row in actual:
        test_loans = encoded[folds == row.fold]
        train_loans = encoded[folds != row.fold]
        p = predict_proba(
            fit_logistic_newton(train_loans[WOE_COLUMNS], train_loans.bad_loan),
            test_loans[WOE_COLUMNS],
        )
        expected = (p.mean(), rank_sum_auc(p, test_loans.bad_loan))
        assert (row.mean_proba, row.auc) == pytest.approx(expected, abs=1e-6)


def test_out_of_time_validation_trains_on_earlier_years(spark, data_dir, encoded):
    loans = read_table(spark, data_dir, "loan_applications")
    with_year = encoded.join(
        to_pandas_by_loan_id(loans.select("loan_id", F.year("issue_d").alias("year")))
    ).dropna()
    train_loans = with_year[with_year.year < 2017]
    with_year["p"] = predict_proba(
        fit_logistic_newton(train_loans[WOE_COLUMNS], train_loans.bad_loan),
        with_year[WOE_COLUMNS],
    )

    actual = {
        row[0]: row[1:]
        for row in modelling.out_of_time_validation(spark, data_dir).collect()
    }
    assert set(actual) == set(with_year.year)
    for year, year_loans in with_year.groupby("year"):
        split = "train" if year < 2017 else "test"
        auc = rank_sum_auc(year_loans.p, year_loans.bad_loan)
        expected = (
            split,
            len(year_loans),
            year_loans.bad_loan.sum(),
            year_loans.p.mean(),
            auc,
        )
        assert actual[year] == pytest.approx(expected, abs=1e-6)


def test_out_of_time_validation_reports_counts_when_model_cannot_be_fitted(
    spark, no_defaults_dir
):
    years = modelling.out_of_time_validation(spark, no_defaults_dir).collect()
    assert years and all(row.loans and row[3:] == (0, None, None) for row in years)


def test_origination_model_is_calibrated_and_ranks_holdout_loans(
    spark, data_dir, originated
):
    rates = to_pandas_by_loan_id(
        read_table(spark, data_dir, "loan_applications").select("loan_id", "int_rate")
    )
    train_loans = originated[originated.split == "train"]
    test_loans = originated[originated.split == "test"].join(rates)
    loans_with_rate = test_loans.dropna()
    assert train_loans.predicted_proba.mean() == pytest.approx(
        train_loans.bad_loan.mean(), abs=1e-6
    )
    assert rank_sum_auc(test_loans.predicted_proba, test_loans.bad_loan) > (
        rank_sum_auc(loans_with_rate.int_rate, loans_with_rate.bad_loan) - 0.03
    )
    expected = scaled_scores(
        originated.predicted_proba, extremes=train_loans.predicted_proba
    )
    assert (originated.credit_score == expected.round()).all()


def test_origination_model_has_no_leakage_from_repayments_or_test_split(
    spark, data_dir, originated, tmp_path
):
    is_train = originated.split == "train"
    is_test = col("loan_id").isin(originated.index[~is_train].tolist())
    perturbed_columns = {name: lit(1) for name in policy.REPAYMENT_COLUMNS} | {
        name: when(is_test, col("bad_loan") * 99).otherwise(col(name))
        for name in ("int_rate", "dti", "annual_inc")
    }
    loans = read_table(spark, data_dir, "loan_applications").withColumns(
        perturbed_columns
    )
    loans.repartition(3).write.parquet(str(tmp_path / "loan_applications.parquet"))

    rescored = to_pandas_by_loan_id(
        modelling.origination_scorecard(spark, str(tmp_path))
    )
    assert rescored[is_train].equals(originated[is_train])


def test_saved_model_scores_open_loans_independently_of_batch(
    spark, data_dir, tmp_path
):
    all_scores = modelling.train_then_score_open_loans(
        spark, data_dir, str(tmp_path)
    ).toPandas()
    open_loans_df = open_loans(read_table(spark, data_dir, "raw_loans"))
    assert len(all_scores) == open_loans_df.count()
    assert all_scores.predicted_proba.between(0, 1, inclusive="neither").all()

    model = load_model(spark, str(tmp_path / "model.json"))
    assert not set(model.information_values) & set(policy.REPAYMENT_COLUMNS)
    grade_a, grade_d = (
        model.score(open_loans_df.where(col("grade") == g)).toPandas() for g in "AD"
    )
    assert grade_a.predicted_proba.mean() < grade_d.predicted_proba.mean()
    subset_scores = grade_a[all_scores.columns]
    assert set(subset_scores.itertuples(index=False)) <= set(
        all_scores.itertuples(index=False)
    )

    save_model(spark, model, str(tmp_path / "copy.json"))
    assert load_model(spark, str(tmp_path / "copy.json")) == model
    with pytest.raises(MissingInputError, match="int_rate"):
        model.score(open_loans_df.drop("int_rate"))


def test_bin_points_sum_to_credit_score(spark, awkward_dir):
    points = modelling.scorecard_points(spark, awkward_dir).toPandas()
    totals = (
        run_reference_sql(awkward_dir, "binned_values")
        .merge(points)
        .groupby("loan_id")
        .points.sum()
    )
    scores = to_pandas_by_loan_id(
        modelling.score_with_saved_model(spark, awkward_dir)
    ).credit_score
    assert (totals.clip(300, 900).round() == scores).all()


def test_read_scorecard_raises_on_missing_intercept(spark, tiny_dir, tmp_path):
    tables = datasets.make_empty_tables(tiny_dir)
    params = tables["scorecard_params"]
    non_intercept_mask = [name != "intercept" for name in params["param"].to_pylist()]
    folder = datasets.write(
        tables | {"scorecard_params": params.filter(non_intercept_mask)}, tmp_path
    )
    with pytest.raises(MissingInputError, match="intercept"):
        read_scorecard(spark, folder)
