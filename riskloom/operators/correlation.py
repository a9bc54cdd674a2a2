"""Pearson correlations computed over pairwise-complete observations.

MLlib's correlation does not support pairwise deletion, and one `corr` per pair exceeds codegen
limits at about a dozen columns. Instead, each task reduces its Arrow batches to centred moments
with a few matrix products, and Spark merges the moments of all tasks.
"""

from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, expr

from riskloom import policy
from riskloom.functions.sqltext import as_number
from riskloom.operators.frames import create_local_df, melt_numbers, fill_missing_counts

MOMENTS_SCHEMA = """pair bigint, n double, mean_a double, mean_b double, spread_a double, spread_b double,
    together double, min_a double, max_a double, min_b double, max_b double"""


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the correlation and complete-row count (`pairs`) for each ordered pair of columns.

    The correlation is null if either column is constant over those rows.
    """
    values_df = df.selectExpr(
        *(f"{as_number(name)} AS c{i}" for i, name in enumerate(columns))
    )
    moments_df = _partition_moments(values_df).filter("n > 0")

    # Moments are centred on each partition's means, so correct for the offset from global means.
    moments_df = moments_df.selectExpr(
        "*",
        *(
            f"mean_{side} - sum(n * mean_{side}) OVER (PARTITION BY pair)"
            f" / sum(n) OVER (PARTITION BY pair) AS off_{side}"
            for side in "ab"
        ),
    )
    pearson = """try_divide(
        sum(together + n * off_a * off_b),
        sqrt(sum(spread_a + n * off_a * off_a) * sum(spread_b + n * off_b * off_b)))"""
    # Detect constant columns by min and max, since rounding can give them a tiny nonzero variance.
    both_non_constant = "min(min_a) < max(max_a) AND min(min_b) < max(max_b)"
    correlations_df = moments_df.groupBy("pair").agg(
        expr("bigint(sum(n)) AS pairs"),
        expr(f"IF({both_non_constant}, {pearson}, NULL) AS correlation"),
    )

    column_pairs = [
        (pair_id, a, b) for pair_id, (a, b) in enumerate(product(columns, repeat=2))
    ]
    pairs_df = create_local_df(
        df.sparkSession, column_pairs, "pair bigint, column_a string, column_b string"
    )
    return fill_missing_counts(pairs_df, correlations_df, ["pair"]).drop("pair")


def target_correlation(
    df: DataFrame, features: Sequence[str], label: str = policy.LABEL
) -> DataFrame:
    """Return each feature's correlation with the label, in ascending order.

    There is only one pair per feature, so Spark's built-in aggregates are sufficient.
    """
    sum_squares_product = "regr_sxx(bad, value) * regr_syy(bad, value)"
    pearson = f"try_divide(regr_sxy(bad, value), sqrt({sum_squares_product}))"
    both_non_constant = "min(value) < max(value) AND min(bad) < max(bad)"
    correlations_df = (
        melt_numbers(df, features, [label])
        .withColumnRenamed(label, "bad")
        .filter("value IS NOT NULL AND bad IS NOT NULL")
        .groupBy("position")
        .agg(
            F.count("*").alias("pairs"),
            expr(f"IF({both_non_constant}, {pearson}, NULL) AS correlation"),
        )
    )
    features_df = create_local_df(
        df.sparkSession, enumerate(features), "position int, feature string"
    )
    filled_df = fill_missing_counts(features_df, correlations_df, ["position"]).drop(
        "position"
    )
    return filled_df.orderBy(asc_nulls_last("correlation"))


def _partition_moments(values_df: DataFrame) -> DataFrame:
    """Compute one `MOMENTS_SCHEMA` row per column pair and partition.

    Entry `[a, b]` of each matrix describes column `a` over the rows where `b` is also non-null.
    The reducer is nested so that it is pickled by value and workers do not need this package.
    """
    shape = (len(values_df.columns),) * 2

    def reduce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, mean, m2, comoment = (np.zeros(shape) for _ in range(4))
        mins = np.full(shape, np.inf)
        maxs = np.full(shape, -np.inf)
        for batch in batches:
            x = np.array(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            )
            valid = ~np.isnan(x)

            # Min and max only detect constant columns, so skip columns already known to vary.
            for a in np.flatnonzero((mins >= maxs).any(axis=1)):
                masked = np.where(valid, x[a], np.nan)
                mins[a] = np.fmin(
                    mins[a], np.fmin.reduce(masked, axis=1, initial=np.inf)
                )
                maxs[a] = np.fmax(
                    maxs[a], np.fmax.reduce(masked, axis=1, initial=-np.inf)
                )

            # Centre on the batch medians to avoid catastrophic cancellation in the sums of squares.
            medians = [
                np.median(col[mask]) if mask.any() else 0.0
                for col, mask in zip(x, valid)
            ]
            centre = np.array(medians)[:, None]
            centred = np.where(valid, x - centre, 0.0)
            weights = valid.astype(float)
            count = weights @ weights.T
            sums = centred @ weights.T
            offset = sums / np.maximum(count, 1)

            batch_frac = count / np.maximum(n + count, 1)
            delta = centre + offset - mean
            m2 += centred**2 @ weights.T - sums * offset + n * batch_frac * delta**2
            comoment += (
                centred @ centred.T - sums * offset.T + n * batch_frac * delta * delta.T
            )
            mean += batch_frac * delta
            n += count

        matrices = (n, mean, mean.T, m2, m2.T, comoment, mins, maxs, mins.T, maxs.T)
        names = [field.split()[0] for field in MOMENTS_SCHEMA.split(",")]
        yield pa.record_batch(
            [np.arange(n.size), *(m.ravel() for m in matrices)], names
        )

    return values_df.mapInArrow(reduce_batches, MOMENTS_SCHEMA)
