"""End-to-end credit model that bundles the fitted preprocessing steps with a scorecard."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskloom import policy
from riskloom.operators.cleaning import CleaningRules, fit_cleaning
from riskloom.operators.features import engineer, fit_caps, source_columns
from riskloom.operators.frames import create_local_df, require_columns
from riskloom.operators.sampling import stratified_split
from riskloom.operators.scorecard import (
    Scorecard,
    encoded_columns,
    encoded_patterns,
    fit_scorecard,
)
from riskloom.operators.selection import fit_bins, filter_by_iv
from riskloom.operators.woe import encode

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CreditModel:
    """Imputation rules, outlier caps, a scorecard and the training IV of each selected feature."""

    cleaning: CleaningRules
    caps: dict[str, float]
    scorecard: Scorecard
    information_values: dict[str, float]

    def score(self, loans: DataFrame) -> DataFrame:
        """Preprocess and score a batch or stream of raw loans. Each is scored independently."""
        require_columns(loans, source_columns(self.information_values))
        return self.scorecard.score(engineer(self.cleaning.apply(loans), self.caps))

    def coefficient_table(self, spark: SparkSession) -> DataFrame:
        """Return each feature's coefficient and IV by ascending coefficient, then the intercept."""
        model = self.scorecard.model
        ivs = self.information_values
        rows = [
            (
                binning.feature,
                model.coefficients[binning.encoded_column],
                ivs[binning.feature],
            )
            for binning in self.scorecard.bins
        ]
        rows = [
            *sorted(rows, key=lambda row: row[1]),
            ("intercept", model.intercept, None),
        ]
        return create_local_df(
            spark, rows, "feature string, coefficient double, iv double"
        )


def fit_credit_model(
    labelled_df: DataFrame,
    candidate_features: Sequence[str] = policy.ORIGINATION_FEATURES,
    label: str = policy.LABEL,
    min_iv: float = policy.IV_FLOOR,
    test_share: float = 0.0,
) -> CreditModel:
    """Fit a credit model using only the given labelled loans.

    Pass only the training set to keep a true holdout. The default candidate features are those
    known at origination, so the model can score loans that have no outcome yet. If `test_share` is
    set, that fraction of the loans is excluded when fitting the coefficients, as in a training run.
    """
    cleaning = fit_cleaning(labelled_df, source_columns(candidate_features))
    cleaned_df = cleaning.apply(labelled_df)
    caps = fit_caps(cleaned_df)
    features_df = engineer(cleaned_df, caps)

    selected_features = filter_by_iv(
        fit_bins(features_df, candidate_features, label), min_iv
    )
    information_values = {counts.feature: counts.iv for counts in selected_features}
    log.info("Kept features with their Information Value: %s", information_values)

    bins = [counts.encoding() for counts in selected_features]
    encoded_df = encode(features_df, bins)
    if test_share:
        encoded_df = stratified_split(
            encoded_df, encoded_columns(bins, label), label, test_share
        )
    scorecard = fit_scorecard(encoded_patterns(encoded_df, bins, label), bins, label)
    return CreditModel(cleaning, caps, scorecard, information_values)
