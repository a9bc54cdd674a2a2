"""Assertion helpers and single-node reference implementations of the library's Spark logic."""

import math
from itertools import pairwise
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from riskloom.operators.frames import create_local_df
from riskloom.queries.catalog import portable_sql

DUCKDB_TYPES = {"varchar": "string", "integer": "int"}


def table(spark, rows, schema: str, partitions: int = 3) -> DataFrame:
    """Create a repartitioned test DataFrame. Single-column rows may be passed as scalars."""
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return create_local_df(spark, rows, schema).repartition(partitions)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, sorted so that their order is independent of the query plan."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def explain_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the `explain` output without capturing stdout, which would not be thread-safe."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def run_duckdb_sql(data_dir: str, sql: str):
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        if path.stem in sql:
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection.sql(sql)


def run_reference_sql(data_dir: str, query_name: str) -> pd.DataFrame:
    """Run a catalog query's reference SQL in DuckDB and return a pandas DataFrame."""
    return run_duckdb_sql(data_dir, portable_sql(query_name)).df()


def assert_matches_sql(df: DataFrame, data_dir: str, query_name: str) -> None:
    expected = run_duckdb_sql(data_dir, portable_sql(query_name))
    dtypes = [str(dtype).lower() for dtype in expected.types]
    assert df.dtypes == list(
        zip(expected.columns, (DUCKDB_TYPES.get(t, t) for t in dtypes))
    )
    assert_same_rows(df.collect(), expected.fetchall())


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert multiset equality, comparing floats within `tolerance` and other values exactly."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        for a, b in zip(actual_row, expected_row, strict=True):
            if isinstance(a, float) and isinstance(b, float):
                is_close = math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
                matches = is_close or (math.isnan(a) and math.isnan(b))
            else:
                matches = a == b
            assert (
                matches
            ), f"{a!r} instead of {b!r}\n     got {actual_row}\n  wanted {expected_row}"


def get_trend_pattern(goods, bads) -> str:
    """Encode default rate changes between adjacent bins as 'u' (up), 'd' (down) or '=' (flat)."""
    rates = [bad / (good + bad) for good, bad in zip(goods, bads)]
    return "".join("u" if a < b else "d" if a > b else "=" for a, b in pairwise(rates))


def rank_sum_auc(scores, labels) -> float:
    ranks = pd.Series(np.asarray(scores, float)).rank().to_numpy()
    labels = np.asarray(labels, bool)
    num_bads = labels.sum()
    num_goods = (~labels).sum()
    return (ranks[labels].sum() - num_bads * (num_bads + 1) / 2) / (
        num_bads * num_goods
    )


def exact_ks(scores, labels, thresholds=None) -> float:
    scores, labels = np.asarray(scores, float), np.asarray(labels, bool)
    thresholds = scores if thresholds is None else thresholds
    bads, goods = (np.sort(sample) for sample in (scores[labels], scores[~labels]))
    cdfs = [
        np.searchsorted(sample, thresholds, side="right") / len(sample)
        for sample in (bads, goods)
    ]
    return np.abs(cdfs[0] - cdfs[1]).max()


def scaled_scores(probabilities, extremes=None) -> np.ndarray:
    """Return unrounded scores, linear in log-odds, mapping the min/max of `extremes` to 900/300."""

    def log_odds(p):
        p = np.clip(np.asarray(p), 1e-6, 1 - 1e-6)
        return np.log(p / (1 - p))

    reference = log_odds(probabilities if extremes is None else extremes)
    return np.interp(
        log_odds(probabilities), [reference.min(), reference.max()], [900, 300]
    )


def fit_logistic_newton(x, y) -> np.ndarray:
    """Return the intercept and coefficients minimising summed log-loss + 0.5 * ||coef||^2."""
    x = np.column_stack([np.ones(len(x)), x])
    ridge = np.diag([0.0] + [1.0] * (x.shape[1] - 1))
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ weights))
        gradient = x.T @ (p - np.asarray(y)) + ridge @ weights
        weights -= np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge, gradient)
    return weights


def predict_proba(weights: np.ndarray, x) -> np.ndarray:
    return 1 / (1 + np.exp(-(weights[0] + np.asarray(x) @ weights[1:])))


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return non_float_key, [
        float(f"{value:.7e}") for value in row if isinstance(value, float)
    ]
