"""Credit scorecard: feature bins, a logistic model on their WoE encodings, and score scaling."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from riskloom import policy
from riskloom.functions.numbers import nan_to_null
from riskloom.functions.scores import credit_score, raw_score, risk_tier
from riskloom.operators.bins import FeatureBins
from riskloom.operators.logistic import LogisticModel, count_patterns, fit_logistic
from riskloom.operators.sampling import TRAIN
from riskloom.operators.woe import encode

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ScoreScale:
    """Raw score bounds that map to the minimum and maximum published credit scores."""

    raw_min: float | None
    raw_max: float | None

    def apply(self, predictions: DataFrame) -> DataFrame:
        """Add `raw_score`, `credit_score` and `risk_tier` for each `predicted_proba`."""
        scaled = credit_score(col("raw_score"), self.raw_min, self.raw_max)
        return (
            predictions.withColumn("raw_score", raw_score(col("predicted_proba")))
            .withColumn("credit_score", scaled)
            .withColumn("risk_tier", risk_tier(col("credit_score")))
        )


@dataclass(frozen=True)
class Scorecard:
    """Scores loans with a row-wise projection that needs no shuffle or Python UDF."""

    bins: tuple[FeatureBins, ...]
    model: LogisticModel
    scale: ScoreScale

    def score(self, loans: DataFrame) -> DataFrame:
        """Add the probability of default, scores and risk tier to loans with feature columns."""
        return self.score_encoded(encode(loans, self.bins)).drop(
            *self.model.coefficients
        )

    def score_encoded(self, encoded: DataFrame) -> DataFrame:
        """Score loans that are already WoE-encoded."""
        return self.scale.apply(
            encoded.withColumn("predicted_proba", self.model.probability())
        )


def fit_scale(predictions: DataFrame) -> ScoreScale:
    """Fit a scale that maps the highest `predicted_proba` to the lowest score, and vice versa."""
    probability = nan_to_null("predicted_proba")
    bounds_df = predictions.agg(
        raw_score(F.max(probability)), raw_score(F.min(probability))
    )
    return ScoreScale(*bounds_df.first())


def encoded_columns(
    bins: Sequence[FeatureBins], label: str = policy.LABEL
) -> list[str]:
    """Return the key, WoE and label columns. Rows that match on these are equivalent to a model."""
    return [policy.KEY, *(binning.encoded_column for binning in bins), label]


def encoded_patterns(
    encoded: DataFrame, bins: Sequence[FeatureBins], label: str = policy.LABEL
) -> DataFrame:
    """Aggregate encoded loans into weighted patterns. Without `split`, all are training data."""
    if "split" not in encoded.columns:
        encoded = encoded.withColumn("split", lit(TRAIN))
    return count_patterns(
        encoded, [*(binning.encoded_column for binning in bins), label, "split"]
    )


def fit_scorecard(
    patterns: DataFrame, bins: Sequence[FeatureBins], label: str = policy.LABEL
) -> Scorecard:
    """Fit the model on the train split of `encoded_patterns`, and the scale on both splits."""
    columns = [binning.encoded_column for binning in bins]
    model = fit_logistic(patterns.filter(col("split") == TRAIN), columns, label)
    scale = fit_scale(patterns.withColumn("predicted_proba", model.probability()))
    log.info("Coefficients %s, intercept %.6f", model.coefficients, model.intercept)
    return Scorecard(tuple(bins), model, scale)
