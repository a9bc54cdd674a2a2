"""The training steps as `pyspark.ml` stages, for use in a `Pipeline` or a `CrossValidator`.

Each model stores its fitted state in one JSON param, so MLlib's built-in `save` and `load` work.
"""

import json
from dataclasses import asdict
from typing import Any, Self

from pyspark.ml import Estimator, Model, Pipeline
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasLabelCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from riskloom import policy
from riskloom.operators.cleaning import fit_cleaning
from riskloom.operators.features import engineer, fit_caps
from riskloom.operators.logistic import LogisticModel, count_patterns, fit_logistic
from riskloom.operators.scorecard import ScoreScale, fit_scale
from riskloom.operators.selection import fit_bins, filter_by_iv
from riskloom.operators.woe import encode
from riskloom.sources.models import bins_from_json, cleaning_from_json


def _param(name: str, doc: str, converter=TypeConverters.toFloat) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class _Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for persistable stages that accept params as keyword arguments."""

    defaults: dict[str, Any] = {}

    def __init__(self, **params: Any) -> None:
        super().__init__()
        self._setDefault(**self.defaults)
        self._set(**params)


class _FittedStateMixin(_Stage, Model):
    state = _param("state", "what was learned, as JSON", TypeConverters.toString)

    @classmethod
    def of(cls, fitted_state: Any) -> Self:
        return cls(state=json.dumps(fitted_state, default=asdict))

    def learned(self) -> Any:
        """Deserialize the fitted state into plain lists and dictionaries."""
        return json.loads(self.getOrDefault(self.state))


class LoanCleanerModel(_FittedStateMixin):
    """Drops sparse columns and imputes missing values in the rest."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return cleaning_from_json(self.learned()).apply(dataset)


class LoanCleaner(_Stage, Estimator, HasInputCols):
    """Identifies sparse `inputCols` to drop and computes the exact median or mode of the rest."""

    maxMissingShare = _param(
        "maxMissingShare", "the share of gaps above which a column is dropped"
    )
    defaults = {
        "inputCols": policy.LOAN_COLUMNS,
        "maxMissingShare": policy.MAX_MISSING_SHARE,
    }

    def _fit(self, dataset: DataFrame) -> LoanCleanerModel:
        max_missing_share = self.getOrDefault(self.maxMissingShare)
        return LoanCleanerModel.of(
            fit_cleaning(dataset, self.getInputCols(), max_missing_share)
        )


class FeatureEngineerModel(_FittedStateMixin):
    """Parses text fields, caps outliers and derives features."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return engineer(dataset, self.learned())


class FeatureEngineer(_Stage, Estimator, HasInputCols):
    """Fits an outlier cap for each of `inputCols`."""

    capQuantile = _param("capQuantile", "the quantile above which values are capped")
    defaults = {"inputCols": ["dti"], "capQuantile": policy.DTI_CAP_QUANTILE}

    def _fit(self, dataset: DataFrame) -> FeatureEngineerModel:
        quantile = self.getOrDefault(self.capQuantile)
        return FeatureEngineerModel.of(fit_caps(dataset, self.getInputCols(), quantile))


class WoeEncoderModel(_FittedStateMixin):
    """Adds `<feature>_woe` for each selected feature, in descending order of Information Value."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return encode(dataset, bins_from_json(self.learned()))


class WoeEncoder(_Stage, Estimator, HasInputCols, HasLabelCol):
    """Fits supervised bins for `inputCols` and selects features by Information Value."""

    ivFloor = _param("ivFloor", "the Information Value that a kept feature exceeds")
    prebins = _param("prebins", "'quantile' or 'tree'", TypeConverters.toString)
    trend = _param(
        "trend", "the allowed course of the default rate", TypeConverters.toString
    )
    defaults = {
        "inputCols": policy.ORIGINATION_FEATURES,
        "labelCol": policy.LABEL,
        "ivFloor": policy.IV_FLOOR,
        "prebins": "quantile",
        "trend": "auto",
    }

    def _fit(self, dataset: DataFrame) -> WoeEncoderModel:
        prebins, trend, iv_floor = map(
            self.getOrDefault, (self.prebins, self.trend, self.ivFloor)
        )
        binned = fit_bins(
            dataset, self.getInputCols(), self.getLabelCol(), prebins, trend
        )
        return WoeEncoderModel.of(
            [counts.encoding() for counts in filter_by_iv(binned, iv_floor)]
        )


class CreditScorerModel(_FittedStateMixin):
    """Adds `predicted_proba`, `raw_score`, `credit_score` and `risk_tier`."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        fitted_state = self.learned()
        probability = LogisticModel(**fitted_state["model"]).probability()
        scale = ScoreScale(**fitted_state["scale"])
        return scale.apply(dataset.withColumn("predicted_proba", probability))


class CreditScorer(_Stage, Estimator, HasLabelCol):
    """Fits a logistic regression on all `_woe` columns, then fits the score scale."""

    penalty = _param(
        "penalty", "the weight of half the squared coefficients in the loss"
    )
    defaults = {"labelCol": policy.LABEL, "penalty": 1.0}

    def _fit(self, dataset: DataFrame) -> CreditScorerModel:
        label = self.getLabelCol()
        penalty = self.getOrDefault(self.penalty)
        woe_cols = [name for name in dataset.columns if name.endswith("_woe")]
        patterns = count_patterns(dataset, [*woe_cols, label])
        model = fit_logistic(patterns, woe_cols, label, penalty)
        scale = fit_scale(patterns.withColumn("predicted_proba", model.probability()))
        return CreditScorerModel.of({"model": model, "scale": scale})


def scorecard_stages() -> Pipeline:
    """Build a pipeline from labelled raw loans to scores, using only origination features."""
    return Pipeline(
        stages=[LoanCleaner(), FeatureEngineer(), WoeEncoder(), CreditScorer()]
    )
