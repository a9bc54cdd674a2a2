"""Jobs that produce tables of scored loans."""

import json
import logging
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if

from riskloom import policy
from riskloom.operators.bins import FeatureBins
from riskloom.operators.cleaning import closed_loans, open_loans
from riskloom.operators.credit_model import CreditModel, fit_credit_model
from riskloom.operators.sampling import stratified_split
from riskloom.operators.scorecard import encoded_patterns, fit_scorecard
from riskloom.operators.woe import encode
from riskloom.sources import storage
from riskloom.sources.models import load_model, save_model
from riskloom.sources.stages import StageFolder

log = logging.getLogger(__name__)


def save_scored(
    scored: DataFrame, output: StageFolder, name: str
) -> tuple[DataFrame, dict]:
    """Save scored loans and return them with the score stats and tier counts observed on write."""
    observation = Observation()
    observed = scored.observe(
        observation,
        F.min("credit_score").alias("min_score"),
        F.max("credit_score").alias("max_score"),
        avg("credit_score").alias("mean_score"),
        *(
            count_if(col("risk_tier") == t.name).alias(t.name)
            for t in policy.RISK_TIERS
        ),
    )
    saved = output.save(name, observed)
    log.info("Saved scores to %s: %s", output.path(name), observation.get)
    return saved, observation.get


def refit_scorecard(
    loans: DataFrame, bins: Sequence[FeatureBins], output: StageFolder
) -> DataFrame:
    """Refit coefficients on a training split using existing bins, and save all loans as `scored`.

    Also writes the new model, its score range and its tier counts to `scorecard.json`.
    """
    split_loans = stratified_split(loans)
    scorecard = fit_scorecard(encoded_patterns(encode(split_loans, bins), bins), bins)
    scored, summary = save_scored(scorecard.score(split_loans), output, "scored")
    report = json.dumps({**asdict(scorecard), "summary": summary}, indent=2)
    storage.write_text(loans.sparkSession, output.path("scorecard.json"), report)
    return scored


def train_origination_model(raw: DataFrame, model_path: str) -> CreditModel:
    """Train a model on closed loans using only features known at origination, and save it."""
    model = fit_credit_model(closed_loans(raw), test_share=policy.TEST_SHARE)
    save_model(raw.sparkSession, model, model_path)
    return model


def score_open_loans(raw: DataFrame, model_path: str, output: StageFolder) -> DataFrame:
    """Score open loans with a saved model and write features and scores to `scored_open_loans`."""
    model = load_model(raw.sparkSession, model_path)
    cols = (
        policy.KEY,
        *model.information_values,
        "predicted_proba",
        "credit_score",
        "risk_tier",
    )
    scored = model.score(open_loans(raw)).select(*cols)
    return save_scored(scored, output, "scored_open_loans")[0]
