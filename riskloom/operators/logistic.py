"""Logistic regression model for the probability of default.

Encoded features have low cardinality, so loans aggregate into a bounded set of weighted patterns
(distinct value combinations). MLlib iterates over those, so the loans are scanned only once.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import log

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, lit

from riskloom import policy
from riskloom.errors import InsufficientTrainingDataError
from riskloom.functions.sqltext import double_literal, quoted
from riskloom.operators.frames import melt_numbers
from riskloom.session import cut_lineage

MAX_ITERATIONS = 1000


@dataclass(frozen=True)
class LogisticModel:
    """Linear model of the log-odds of default, with coefficients keyed by column name."""

    coefficients: Mapping[str, float]
    intercept: float

    def probability(self) -> Column:
        """Return the probability of default as a native SQL expression, without vectors or UDFs."""
        terms = [
            f"{double_literal(c)} * {quoted(name)}"
            for name, c in self.coefficients.items()
        ]
        log_odds = " + ".join([double_literal(self.intercept), *terms])
        return expr(f"1 / (1 + exp(-({log_odds})))")


def count_patterns(encoded: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of `columns`, each with its row count as `weight`."""
    patterns = encoded.groupBy(*columns).agg(count("*").alias("weight"))
    # Sort so that floating-point sums during fitting do not depend on the input row order.
    return cut_lineage(patterns.sortWithinPartitions(*columns))


def fit_logistic(
    patterns: DataFrame,
    columns: Sequence[str],
    label: str = policy.LABEL,
    l2_penalty: float = 1.0,
) -> LogisticModel:
    """Fit an L2-regularised logistic regression on the output of `count_patterns`.

    Minimises summed log-loss plus `l2_penalty / 2` times the squared, unscaled coefficients. The
    intercept is not penalised, so it absorbs constant columns, whose coefficients are exactly 0.
    """
    row_count, bad_count, *varying_flags = patterns.selectExpr(
        "sum(weight)",
        f"sum(weight * {quoted(label)})",
        *(f"min({quoted(name)}) < max({quoted(name)})" for name in columns),
    ).first()
    if not bad_count or bad_count == row_count:
        raise InsufficientTrainingDataError(
            "The training loans must include both repaid and defaulted loans."
        )

    zero_coefficients = dict.fromkeys(columns, 0.0)
    varying_cols = [name for name, varies in zip(columns, varying_flags) if varies]
    if not varying_cols:
        return LogisticModel(
            zero_coefficients, log(bad_count / (row_count - bad_count))
        )

    # MLlib minimises the mean loss, so the penalty is divided by the number of loans.
    fitted = LogisticRegression(
        labelCol=label,
        weightCol="weight",
        regParam=l2_penalty / row_count,
        standardization=False,
        maxIter=MAX_ITERATIONS,
    ).fit(
        patterns.select(
            label, "weight", array_to_vector(array(*varying_cols)).alias("features")
        )
    )
    initial = LogisticModel(
        dict(zip(varying_cols, fitted.coefficients.toArray())), fitted.intercept
    )
    refined = _newton_step(initial, patterns, label, l2_penalty)
    return LogisticModel(zero_coefficients | refined.coefficients, refined.intercept)


def _newton_step(
    model: LogisticModel, patterns: DataFrame, label: str, l2_penalty: float
) -> LogisticModel:
    """Refine a nearly converged model with one Newton step, in a single pass over the patterns.

    The last digits of MLlib's solution depend on partitioning, and tightening its convergence
    tolerance costs many passes and makes its line search fail.
    """
    columns = ["_one", *model.coefficients]
    predictions = patterns.withColumns({"_one": lit(1.0), "_p": model.probability()})
    p = col("_p")
    weighted = col("weight") * col("value")
    factors = [p - col(label), *(p * (1 - p) * col(name) for name in columns)]
    grouped = melt_numbers(predictions, columns, predictions.columns).groupBy(
        "position"
    )
    sums = np.array(
        sorted(grouped.agg(*(F.sum(weighted * factor) for factor in factors)).collect())
    )

    params = np.array([model.intercept, *model.coefficients.values()])
    ridge = np.diag([0.0] + [l2_penalty] * len(model.coefficients))
    gradient = sums[:, 1] + ridge @ params
    hessian = sums[:, 2:] + ridge
    intercept, *coefficients = (
        params - np.linalg.lstsq(hessian, gradient, rcond=None)[0]
    ).tolist()
    return LogisticModel(dict(zip(model.coefficients, coefficients)), intercept)
