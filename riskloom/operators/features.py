"""Feature engineering for cleaned loans. Only the outlier caps are fitted from the data."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, log1p, when

from riskloom import policy
from riskloom.functions.numbers import nan_to_null, ratio_or_zero
from riskloom.functions.parsing import (
    decimal_number,
    employment_years,
    percent_number,
    term_months,
)
from riskloom.operators.frames import numeric_columns
from riskloom.operators.quantiles import exact_quantiles

# Parsers for numeric columns exported with a unit, such as ' 36 months' and '13.56%'.
NUMBER_PARSERS = {"term": term_months, "int_rate": percent_number}


class Derivation(NamedTuple):
    """A derived feature's formula and its input columns, in argument order."""

    inputs: tuple[str, ...]
    formula: Callable[..., Column]


DERIVED_FEATURES = {
    "payment_to_income": Derivation(
        ("installment", "annual_inc"),
        lambda payment, income: ratio_or_zero(payment, income / 12),
    ),
    "delinq_flag": Derivation(
        ("delinq_2yrs",), lambda count: when(count > 0, 1).otherwise(0)
    ),
    "fico_midpoint": Derivation(
        ("fico_range_low", "fico_range_high"), lambda low, high: (low + high) / 2
    ),
    "loan_to_income": Derivation(("loan_amnt", "annual_inc"), ratio_or_zero),
    "emp_length_numeric": Derivation(("emp_length",), employment_years),
    "annual_inc_log": Derivation(("annual_inc",), log1p),
}


def source_columns(features: Iterable[str]) -> list[str]:
    """Return the distinct source columns required by the given features."""
    sources = (
        DERIVED_FEATURES[name].inputs if name in DERIVED_FEATURES else (name,)
        for name in features
    )
    return list(dict.fromkeys(column for inputs in sources for column in inputs))


def coerce_numbers(
    loans: DataFrame,
    columns: Iterable[str],
    parsers: Mapping[str, Callable] = NUMBER_PARSERS,
) -> DataFrame:
    """Parse the string columns among `columns` as doubles; unparseable values become null.

    Columns without an entry in `parsers` must contain plain decimal numbers.
    """
    string_cols = {name for name, dtype in loans.dtypes if dtype == "string"}
    return loans.withColumns(
        {
            name: parsers.get(name, decimal_number)(col(name))
            for name in columns
            if name in string_cols
        }
    )


def fit_caps(
    loans: DataFrame,
    columns: Sequence[str] = ("dti",),
    level: float = policy.DTI_CAP_QUANTILE,
) -> dict[str, float]:
    """Compute each column's cap as an exact quantile, skipping non-numeric and empty columns."""
    numeric_cols = [name for name in numeric_columns(loans) if name in columns]
    quantiles = exact_quantiles(loans, numeric_cols, [level])
    return {name: cap for name, (cap,) in quantiles.items() if cap is not None}


def cap_outliers(loans: DataFrame, caps: Mapping[str, float]) -> DataFrame:
    """Clip each column at its upper cap. Missing values stay missing."""
    return loans.withColumns(
        {
            name: when(nan_to_null(name) > cap, cap).otherwise(nan_to_null(name))
            for name, cap in caps.items()
            if name in loans.columns
        }
    )


def derive_features(
    loans: DataFrame, names: Iterable[str] = tuple(DERIVED_FEATURES)
) -> DataFrame:
    """Add each named feature whose input columns exist."""
    numeric_cols = set(numeric_columns(loans))

    def prepare_input(name: str) -> Column:
        if name == "emp_length":
            return col(name)
        return nan_to_null(name) if name in numeric_cols else decimal_number(col(name))

    derivations = {name: DERIVED_FEATURES[name] for name in names}
    return loans.withColumns(
        {
            name: formula(*map(prepare_input, inputs))
            for name, (inputs, formula) in derivations.items()
            if set(inputs) <= set(loans.columns)
        }
    )


def engineer(cleaned_df: DataFrame, caps: Mapping[str, float]) -> DataFrame:
    """Parse numbers, cap outliers and derive features in one projection, on a batch or stream."""
    return derive_features(
        cap_outliers(coerce_numbers(cleaned_df, [*NUMBER_PARSERS, *caps]), caps)
    )
