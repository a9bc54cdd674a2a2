"""Unit tests for column expressions. The malformed input strings are synthetic."""

import math
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from riskloom.functions import evidence, loans, numbers, parsing, scores
from riskloom.operators.frames import create_local_df


@pytest.fixture
def applied(spark):
    """Return a helper that evaluates an expression on values of a SQL type, preserving order."""

    def apply(function, dtype, values):
        df = create_local_df(spark, zip(values), f"x {dtype}")
        return [row[0] for row in df.select(function(col("x"))).collect()]

    return apply


PARSING_CASES = {
    parsing.decimal_number: {
        **{" 12.5 ": 12.5, "+3": 3.0, "-0.25": -0.25},
        **dict.fromkeys(
            ["12,5", "12.5%", ".5", "5.", "1e3", "NaN", "1d", "٣", "1\n", "", None]
        ),
    },
    parsing.percent_number: {
        "13.56%": 13.56,
        " 7 %": 7.0,
        "9.5": 9.5,
        "13,56%": None,
        "%": None,
    },
    parsing.term_months: {
        " 36 months": 36.0,
        "x60y36": 60.0,
        "three years": None,
        None: None,
    },
    parsing.employment_years: {
        **{
            "< 1 year": 0,
            "<1": 0,
            "1 year": 1,
            "10+ years": 10,
            "\t100": 10,
            "15 years": 15,
        },
        **{" <1 year": 0, "retired": 0, "99999999999 years": 0, None: 0},
    },
    parsing.unless_missing: {
        "n/a": None,
        "#N/A N/A": None,
        "": None,
        " NA": " NA",
        "na": "na",
    },
    loans.default_flag: {"Charged Off": 1, "Fully Paid": 0, "charged off": 0, None: 0},
    loans.is_closed: {
        "Charged Off": True,
        "Fully Paid": True,
        "Fully Paid ": False,
        None: None,
    },
}


@pytest.mark.parametrize(
    "function", PARSING_CASES, ids=lambda function: function.__name__
)
def test_strings_are_parsed_as_documented(applied, function):
    expected = PARSING_CASES[function]
    assert dict(zip(expected, applied(function, "string", expected))) == expected


def test_issue_month_is_case_insensitive_and_returns_null_for_other_formats(applied):
    inputs = [
        "Dec-2018",
        "jAN-2010",
        "December-2018",
        "Dec-18",
        "2018-12",
        " Dec-2018",
        None,
    ]
    months = applied(
        lambda text: loans.month_label(parsing.issue_month(text)), "string", inputs
    )
    assert months == ["2018-12", "2010-01", None, None, None, None, None]


def test_round_half_even_operates_on_scaled_double(applied):
    values = [0.125, 1.015, 2.665, 2.675, None]
    rounded = applied(lambda x: numbers.round_half_even(x, 2), "double", values)
    assert rounded == [0.12, 1.01, 2.66, 2.68, None]


def test_exact_quotient_rounds_half_up(applied):
    def compute_rate(defaults):
        return numbers.exact_quotient(defaults * 100, lit(160 * 10**12), places=2)

    rates = applied(
        compute_rate, "bigint", [23 * 10**12, 23 * 10**12 - 1, 0, 160 * 10**12]
    )
    assert rates == [Decimal(text) for text in ("14.38", "14.37", "0", "100")]


def test_clamp_preserves_null(applied):
    assert applied(lambda x: numbers.clamp(x, 1, 5), "int", [0, 3, 9, None]) == [
        1,
        3,
        5,
        None,
    ]


def test_raw_score_gains_twenty_points_when_odds_double(applied):
    raw_scores = applied(
        scores.raw_score, "double", [0.95, 0.5, 1 / 3, 0.0, -1.0, 1.0, 2.0]
    )
    expected = [600, 684.9586, 704.9586, 1083.5899, 1083.5899, 286.3272, 286.3272]
    assert raw_scores == pytest.approx(expected, abs=1e-4)
    assert applied(scores.raw_score, "double", [None, math.nan]) == [None, None]


def test_scaled_scores_are_clamped_and_round_half_to_even(applied):
    raw_scores = [-5.0, 0.0, 1.0, 3.0, 16.0, 99.0, None]
    scaled = applied(lambda x: scores.credit_score(x, 0.0, 16.0), "double", raw_scores)
    assert scaled == [300, 300, 338, 412, 900, 900, None]


def test_zero_width_range_returns_min_score(applied):
    assert applied(
        lambda x: scores.credit_score(x, 7.0, 7.0), "double", [7.0, None]
    ) == [300, None]


def test_unmatched_scores_fall_back_to_riskiest_tier(applied):
    tiers = applied(
        scores.risk_tier, "double", [800, 720, 660, 600, 599, 799.5, 901, None]
    )
    assert tiers == [
        "Super Prime",
        "Prime",
        "Near Prime",
        "Subprime",
        *["Deep Subprime"] * 4,
    ]


def test_score_band_is_null_out_of_range_unless_open_ended(applied):
    values = [299, 300, 719, 900, 901, None]
    bounded = applied(scores.score_band, "int", values)
    open_ended = applied(lambda x: scores.score_band(x, open_ended=True), "int", values)
    assert bounded == [None, "300-599", "660-719", "800-900", None, None]
    assert open_ended == ["300-599", "300-599", "660-719", "800-900", "800-900", None]


def test_only_ledger_income_band_assigns_unmatched_incomes_to_top_band(applied):
    incomes = [24_999.99, 25_000, 49_999.5, None]
    contiguous_bands = applied(loans.income_band, "double", incomes)
    ledger_bands = applied(loans.ledger_income_band, "double", incomes)
    assert contiguous_bands == ["< 25k", "25k - 50k", "25k - 50k", None]
    assert ledger_bands == ["< 25k", "25k - 50k", "100k+", "100k+"]


def test_woe_and_iv_are_zero_for_single_class_bin(applied):
    shares = [0.6, 0.0, None]
    woes = applied(
        lambda good: evidence.weight_of_evidence(good, lit(0.2)), "double", shares
    )
    iv_terms = applied(
        lambda good: evidence.information_value(good, lit(0.2)), "double", shares
    )
    assert woes == pytest.approx([math.log(3), 0, 0])
    assert iv_terms == pytest.approx([0.4 * math.log(3), 0, 0])


def test_iv_strength_labels_at_threshold_boundaries(applied):
    labels = applied(
        evidence.iv_strength, "double", [0.019, 0.02, 0.10, 0.11, 0.30, 0.50, 0.51]
    )
    assert labels == [
        "Not useful",
        "Weak",
        "Weak",
        "Medium",
        "Medium",
        "Strong",
        "Suspicious",
    ]
