"""Bucketize multiple numeric columns at once and map each bin to a value.

Lookups run inside a projection, so they need no join and also work on streaming DataFrames. A small
number of bins, as in a scorecard, uses CASE WHEN expressions. With many bins the generated code
would be too large for the JVM to compile, so MLlib's `Bucketizer` (binary search) is used instead.
"""

import math
import sys
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from riskloom.functions.sqltext import double_literal, quoted

MAX_COMPARISONS = 64


class BinLookup(NamedTuple):
    """A numeric column, ascending `cuts` between left-closed bins, and a value for each bin.

    Null and NaN map to `missing`. A duplicate cut point creates an empty bin.
    """

    column: str
    cuts: Sequence[float]
    values: Sequence[float]
    missing: float


def apply_bin_lookups(
    df: DataFrame, lookups: Mapping[str, BinLookup], dtype: str
) -> DataFrame:
    """Add one column of SQL type `dtype` per lookup, named by its key."""
    if sum(len(lookup.cuts) + 1 for lookup in lookups.values()) > MAX_COMPARISONS:
        return _lookup_with_bucketizer(df, lookups, dtype)
    return df.withColumns(
        {
            name: _lookup_with_case_when(lookup).cast(dtype)
            for name, lookup in lookups.items()
        }
    )


def _lookup_with_case_when(lookup: BinLookup) -> Column:
    """Build a CASE expression. Null and NaN (which sorts above infinity) fall through to ELSE."""
    x = f"double({quoted(lookup.column)})"
    conditions = [
        *(f"< {double_literal(cut)}" for cut in lookup.cuts),
        f"<= {double_literal(math.inf)}",
    ]
    cases = (
        f"WHEN {x} {cond} THEN {double_literal(v)}"
        for cond, v in zip(conditions, lookup.values)
    )
    return expr(f"CASE {' '.join(cases)} ELSE {double_literal(lookup.missing)} END")


def _lookup_with_bucketizer(
    df: DataFrame, lookups: Mapping[str, BinLookup], dtype: str
) -> DataFrame:
    input_cols, bucket_cols = (
        [f"_{prefix}{i}" for i in range(len(lookups))] for prefix in ("x", "bucket")
    )
    input_exprs, splits, output_exprs = [], [], []
    for (name, lookup), input_col, bucket_col in zip(
        lookups.items(), input_cols, bucket_cols
    ):
        # `Bucketizer` needs an inner split and sorts -0.0 below 0.0. A split at -0.0 handles both.
        cuts = [min(cut, sys.float_info.max) for cut in lookup.cuts]
        left_edges = sorted({-math.inf, -0.0, *cuts})
        values = [
            *(lookup.values[bisect_right(cuts, edge)] for edge in left_edges),
            lookup.missing,
        ]
        values_array = (
            f"CAST(array({', '.join(map(double_literal, values))}) AS array<{dtype}>)"
        )
        input_exprs.append(
            f"ifnull(double({quoted(lookup.column)}), double('NaN')) AS {input_col}"
        )
        splits.append([*left_edges, math.inf])
        output_exprs.append(f"get({values_array}, int({bucket_col})) AS {quoted(name)}")

    bucketizer = Bucketizer(
        splitsArray=splits,
        inputCols=input_cols,
        outputCols=bucket_cols,
        handleInvalid="keep",
    )
    other_cols = [quoted(name) for name in df.columns if name not in lookups]
    return bucketizer.transform(df.selectExpr(*other_cols, *input_exprs)).selectExpr(
        *other_cols, *output_exprs
    )
