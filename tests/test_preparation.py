"""Test cleaning, feature engineering and profiling on small synthetic loan datasets."""

import math

import numpy as np
import pandas as pd
import pytest

from riskloom.errors import MissingInputError
from riskloom.operators import cleaning, features, quantiles
from riskloom.operators.correlation import correlation_matrix
from riskloom.operators.histograms import default_rate_by_band, histograms
from riskloom.queries import profiling
from tests.support import collect_sorted_rows, run_reference_sql, table


def fit_and_apply_cleaning(df):
    return cleaning.fit_cleaning(df, df.columns).apply(df)


def test_closed_loans_requires_exact_status_match(spark):
    statuses = ["Fully Paid", "Charged Off", "Current", "Default", "fully paid", None]
    closed = cleaning.closed_loans(table(spark, statuses, "loan_status string"))
    assert collect_sorted_rows(closed) == [("Charged Off", 1), ("Fully Paid", 0)]


def test_closed_loans_raises_on_missing_status_column(spark):
    with pytest.raises(MissingInputError, match="loan_status"):
        cleaning.closed_loans(spark.range(1))


def test_modelling_columns_are_returned_in_declared_order(spark):
    loans = table(
        spark, [], "purpose string, dti double, zip string, term int, loan_id bigint"
    )
    assert cleaning.modelling_columns(loans).columns == [
        "loan_id",
        "term",
        "dti",
        "purpose",
    ]


def test_drops_only_columns_above_missing_rate_threshold(spark):
    rows = [
        (1.0, 1.0, "a"),
        (2.0, 2.0, "a"),
        (3.0, math.nan, None),
        *[(None, None, None)] * 2,
    ]
    df = table(spark, rows, "two_gaps double, three_gaps double, three_blanks string")
    assert fit_and_apply_cleaning(df).columns == ["two_gaps"]


def test_imputed_median_of_integer_column_is_not_truncated(spark):
    imputed = fit_and_apply_cleaning(table(spark, [1, 2, 3, 100, None], "x int"))
    assert collect_sorted_rows(imputed) == [(1.0,), (2.0,), (2.5,), (3.0,), (100.0,)]


def test_mode_imputation_breaks_ties_by_lowest_value_and_preserves_empty_strings(spark):
    imputed = fit_and_apply_cleaning(
        table(spark, [*"bBcbBc", "", None], "`a.b` string")
    )
    assert [text for (text,) in collect_sorted_rows(imputed)] == ["", *"BBBbbcc"]


def test_cleaning_rules_apply_to_new_loans_without_refitting(spark):
    train_loans = table(spark, [(10.0, "A"), (20.0, "A")], "dti double, grade string")
    rules = cleaning.fit_cleaning(train_loans)
    assert collect_sorted_rows(
        rules.apply(table(spark, [None, 99.0], "dti double"))
    ) == [(15.0,), (99.0,)]


def test_cleaning_and_features_accept_string_or_numeric_term_and_rate(spark):
    null_rows = [(None, None)]
    string_df = table(
        spark, [(" 36 months", "9.5%")] * 2 + null_rows, "term string, int_rate string"
    )
    numeric_df = table(spark, [(36, 9.5)] * 2 + null_rows, "term int, int_rate double")
    for train_df, test_df in ((string_df, numeric_df), (numeric_df, string_df)):
        imputed = cleaning.fit_cleaning(train_df).apply(test_df)
        assert (
            collect_sorted_rows(features.engineer(imputed, caps={}))
            == [(36.0, 9.5)] * 3
        )


def test_outlier_capping_interpolates_and_preserves_missing_values(spark):
    loans = table(spark, [1.0, 2.0, 3.0, 100.0, None, math.nan], "dti double")
    capped = features.cap_outliers(loans, features.fit_caps(loans))
    assert [dti for (dti,) in collect_sorted_rows(capped)] == pytest.approx(
        [1, 2, 3, 97.09, None, None]
    )


def test_ratios_are_zero_when_income_is_zero_or_null(spark):
    rows = [(income, 500.0, 12_000.0) for income in (60_000.0, 0.0, None, -1.0)]
    loans = table(
        spark, rows, "annual_inc double, installment double, loan_amnt double"
    )
    derived = {
        row.annual_inc: row[3:] for row in features.derive_features(loans).collect()
    }
    assert derived == {
        60_000.0: (0.1, 0.2, pytest.approx(math.log(60_001))),
        0.0: (0.0, 0.0, 0.0),
        None: (0.0, 0.0, None),
        -1.0: (-6000.0, -12_000.0, None),
    }


def test_engineer_skips_features_with_missing_inputs_and_preserves_numeric_values(
    spark,
):
    loans = table(
        spark, [(36, "13.5%", 700)], "term int, int_rate string, fico_range_low int"
    )
    assert collect_sorted_rows(features.engineer(loans, {"dti": 40.0})) == [
        (36, 13.5, 700)
    ]


def test_histograms_match_numpy(spark):
    rng = np.random.default_rng(5)
    columns = {
        "on_edges": rng.integers(0, 41, 500) / 10,
        "signed": rng.normal(size=500).round(),
        "constant": np.full(500, 13.56),
    }
    rows = [
        *zip(*(values.tolist() for values in columns.values()), [None] * 500),
        (math.nan,) * 4,
    ]
    df = table(
        spark, rows, "on_edges double, signed double, constant double, absent double"
    )
    actual = histograms(df, dict.fromkeys(df.columns, 40)).toPandas()
    assert list(actual.feature.unique()) == list(columns)
    for name, bins in actual.groupby("feature"):
        counts, edges = np.histogram(columns[name], 40)
        assert bins.loans.tolist() == counts.tolist()
        assert [*bins.lo, bins.hi.iloc[-1]] == edges.tolist()


@pytest.mark.parametrize("values", [list(range(662, 843, 3)), [700] * 4])
def test_bands_match_pandas_cut(spark, values):
    loans = table(spark, [(x, x % 2) for x in values], "x int, bad_loan int")
    actual = default_rate_by_band(loans, "x").toPandas()
    bands, edges = pd.cut(values, 15, retbins=True)
    assert actual.loans.tolist() == bands.value_counts().tolist()
    assert actual.lo.tolist() == pytest.approx(edges[:-1])


def test_correlations_use_pairwise_deletion_and_are_stable_with_large_offset(
    spark, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "16"})
    rng = np.random.default_rng(9)
    base = rng.normal(size=300).round(3)
    pdf = pd.DataFrame(
        {
            "a": np.where(rng.random(300) < 0.3, np.nan, base),
            "far": 2.0**33 + (8 * base + rng.normal(size=300)).round(),
            "constant": 13.56,
            "step": np.where(base > 0, 0.1, 0.7),
            "upper_half": np.where(base > 0, base, np.nan),
        }
    )
    df = table(spark, pdf.itertuples(index=False), " double, ".join(pdf) + " double", 7)
    expected = pdf.assign(far=pdf.far - 2.0**33).corr()
    for a, b, pairs, correlation in correlation_matrix(df, df.columns).collect():
        complete_pairs = pdf[pdf[a].notna() & pdf[b].notna()]
        has_variance = (
            complete_pairs[a].nunique() > 1 and complete_pairs[b].nunique() > 1
        )
        assert pairs == len(complete_pairs)
        assert correlation == (
            pytest.approx(expected[a][b], abs=1e-7) if has_variance else None
        )


def test_approximate_quantiles_of_raw_loans_are_within_rank_error_bound(
    spark, data_dir
):
    closed = run_reference_sql(data_dir, "closed_loans")
    estimates = profiling.approx_column_quantiles(spark, data_dir).collect()
    assert len(estimates) == 4 * (len(closed.select_dtypes("number").columns) - 2)
    for name, percentile, n, estimate in estimates:
        values = closed[name].dropna()
        rank = n * percentile / 100
        tolerance = 0.001 * n + 1
        assert n == len(values)
        assert (values < estimate).sum() <= rank + tolerance
        assert (values <= estimate).sum() >= rank - tolerance


@pytest.mark.parametrize("level", [0.0, 0.2, 0.5, 0.69, 0.99, 1.0])
def test_caps_include_imputed_values_without_extra_scans(spark, monkeypatch, level):
    values = [1 + n / 9973 for n in range(200)]
    rows = [(value, None, "A") for value in [*values, *[None] * 120]]
    loans = table(spark, rows, "dti double, revol_util double, grade string")
    scans, count_cells = [], quantiles._count_cells
    monkeypatch.setattr(
        quantiles,
        "_count_cells",
        lambda *args: scans.append(args) or count_cells(*args),
    )
    _, caps = cleaning.fit_cleaning_and_caps(loans, dict.fromkeys(loans.columns, level))
    imputed = [*values, *[np.median(values)] * 120]
    assert caps == {"dti": pytest.approx(np.quantile(imputed, level), rel=1e-14)}
    assert len(scans) == 2
