"""Five-stage training pipeline from raw loans to saved scores and metrics.

Each stage reads the table saved by the previous one. This truncates the lineage, enables column
pruning for the repeated scans during fitting, and allows an interrupted run to be resumed.
"""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit

from riskloom import policy
from riskloom.errors import MissingInputError
from riskloom.functions.outcomes import count_loans, loans_and_defaults
from riskloom.operators.bins import BinCounts
from riskloom.operators.cleaning import (
    closed_loans,
    fit_cleaning_and_caps,
    missing_value_conditions,
    modelling_columns,
)
from riskloom.operators.credit_model import CreditModel
from riskloom.operators.features import engineer, fit_caps
from riskloom.operators.frames import create_local_df, name_at
from riskloom.operators.sampling import TEST, fit_split
from riskloom.operators.scorecard import (
    encoded_columns,
    encoded_patterns,
    fit_scorecard,
)
from riskloom.operators.selection import fit_bins, filter_by_iv
from riskloom.operators.woe import encode
from riskloom.plans.evaluation import evaluate
from riskloom.plans.scoring import save_scored
from riskloom.session import run_concurrently
from riskloom.sources.models import (
    bins_from_json,
    counts_from_json,
    model_from_json,
    save_model,
)
from riskloom.sources.raw_loans import read_raw_loans
from riskloom.sources.stages import StageFolder

log = logging.getLogger(__name__)

STAGES = ("cleaned", "features", "woe", "scored")


@dataclass(frozen=True)
class TrainingSettings:
    """Configuration for a training run."""

    candidates: Sequence[str] = policy.CANDIDATE_FEATURES
    max_missing_share: float = policy.MAX_MISSING_SHARE
    cap_quantile: float = policy.DTI_CAP_QUANTILE
    prebins: str = "quantile"
    cut_tolerance: float = policy.CUT_TOLERANCE
    trend: str = "auto"
    iv_floor: float = policy.IV_FLOOR
    test_share: float = policy.TEST_SHARE
    seed: int = policy.SEED
    file_format: str = "parquet"


class TrainingRun:
    """A training run persisted to a folder. Each stage can run on its own once its input exists."""

    def __init__(
        self, spark: SparkSession, folder: str, settings: TrainingSettings | None = None
    ) -> None:
        self.spark = spark
        self.settings = settings or TrainingSettings()
        self.folder = StageFolder(spark, folder, self.settings.file_format)

    def run(self, raw_path: str, multiline: bool = False) -> DataFrame:
        """Run all five stages, overwriting any previous output, and return a summary row."""
        self.clean(read_raw_loans(self.spark, raw_path, self.folder, multiline))
        return self.resume()

    def resume(self) -> DataFrame:
        """Resume after the last finished stage, save `model.json`, and return a summary row.

        Finished stages are reused even if they were built with different settings.
        """
        self.complete_stages()
        save_model(self.spark, self.model(), self.folder.path("model.json"))
        metadata = self._facts("scored")
        return self.evaluate().select(
            "loans",
            "defaults",
            lit(self.test_loans()).cast("bigint").alias("test_loans"),
            lit(len(self._facts("woe")["bins"])).alias("features_kept"),
            lit(metadata["summary"]["min_score"]).alias("min_score"),
            lit(metadata["summary"]["max_score"]).alias("max_score"),
            "ks",
            "auc",
            "gini",
            "approval_rate_pct",
        )

    def complete_stages(self, last_stage: str = STAGES[-1]) -> list[str]:
        """Build unfinished stages through `last_stage` and return those already finished."""
        self.folder.require("cleaned")
        finished = self.finished_stages()
        builders = {"features": self.engineer, "woe": self.encode, "scored": self.score}
        for stage in STAGES[len(finished) : STAGES.index(last_stage) + 1]:
            builders[stage]()
        return finished

    def finished_stages(self) -> list[str]:
        """Return finished stages in order, stopping at the first missing or stale one.

        A stage is stale if it was not built from the current version of its upstream stage.
        """
        finished, upstream_stamp = [], None
        for stage in STAGES:
            receipt = self.folder.receipt(stage)
            if receipt is None or receipt.source != upstream_stamp:
                break
            finished.append(stage)
            upstream_stamp = receipt.stamp
        return finished

    def clean(self, raw: DataFrame) -> DataFrame:
        """Stage 1: select and label closed loans, drop sparse columns and impute missing values."""
        loans = modelling_columns(closed_loans(raw))
        quantile = self.settings.cap_quantile
        rules, caps = fit_cleaning_and_caps(
            loans, {"dti": quantile}, max_missing_share=self.settings.max_missing_share
        )
        imputed = rules.apply(loans)

        observation = Observation()
        missing_count_sql = " + ".join(
            f"int({cond})" for cond in missing_value_conditions(imputed).values()
        )
        observed = imputed.withColumn("_gaps", expr(missing_count_sql)).observe(
            observation, *loans_and_defaults(), F.sum("_gaps").alias("remaining_nulls")
        )
        cleaned = self.folder.save("cleaned", observed.drop("_gaps"))
        log.info("Cleaned %s; dropped columns: %s", observation.get, rules.dropped)
        metadata = {"cleaning": asdict(rules), "cap_quantile": quantile, "caps": caps}
        self.folder.finish(
            "cleaned", cleaned, None, **metadata, summary=observation.get
        )
        return cleaned

    def engineer(self) -> DataFrame:
        """Stage 2: parse text fields, cap debt-to-income and derive features.

        Reuses the cap fitted in stage 1, unless that stage ran with a different quantile.
        """
        cleaned, upstream = self.folder.read("cleaned")
        if upstream.facts.get("cap_quantile") == self.settings.cap_quantile:
            caps = upstream.facts["caps"]
        else:
            caps = fit_caps(cleaned, level=self.settings.cap_quantile)
        features = self.folder.save("features", engineer(cleaned, caps))
        log.info(
            "Capped at %s; the features stage has %d columns",
            caps,
            len(features.columns),
        )
        self.folder.finish("features", features, upstream, caps=caps)
        return features

    def encode(self) -> list[BinCounts]:
        """Stage 3: WoE-encode the features selected by IV and return the bins of all candidates."""
        features, upstream = self.folder.read("features")
        settings = self.settings
        binned = fit_bins(
            features,
            settings.candidates,
            prebins=settings.prebins,
            trend=settings.trend,
            cut_tolerance=settings.cut_tolerance,
        )
        selected = filter_by_iv(binned, settings.iv_floor)
        ivs = {counts.feature: counts.iv for counts in selected}
        log.info("Kept features with their Information Value: %s", ivs)

        bins = [counts.encoding() for counts in selected]
        encoded = self.folder.save(
            "woe", encode(features, bins).select(encoded_columns(bins))
        )
        self.folder.save("iv_summary", self._iv_table(ivs))
        metadata = {
            "bins": list(map(asdict, bins)),
            "binned": list(map(asdict, binned)),
        }
        self.folder.finish("woe", encoded, upstream, **metadata, ivs=ivs)
        return binned

    def score(self) -> DataFrame:
        """Stage 4: fit on the training set and save each loan's features, score and split.

        Features are re-encoded rather than joined to the WoE rows, which avoids a shuffle and join
        fan-out on duplicate IDs. If the matching features stage is unavailable, the WoE rows are
        scored instead.
        """
        encoded, upstream = self.folder.read("woe")
        assign_split = fit_split(
            encoded,
            encoded.columns,
            test_share=self.settings.test_share,
            seed=self.settings.seed,
        )
        bins = bins_from_json(upstream.facts["bins"])
        patterns = encoded_patterns(assign_split(encoded), bins)
        scorecard, (test_count,) = run_concurrently(
            self.spark,
            lambda: fit_scorecard(patterns, bins),
            patterns.agg(count_loans(col("split") == TEST, "weight")).first,
        )

        features_receipt = self.folder.receipt("features")
        if features_receipt and features_receipt.stamp == upstream.source:
            split_loans = assign_split(encode(self.table("features"), bins))
            loans = scorecard.score_encoded(split_loans).drop(
                *scorecard.model.coefficients
            )
        else:
            log.warning(
                "The features behind the WoE stage are gone; scoring the WoE rows instead"
            )
            loans = scorecard.score_encoded(assign_split(encoded))
        scored, summary = save_scored(loans, self.folder, "scored")
        metadata = {
            "scorecard": asdict(scorecard),
            "test_loans": test_count,
            "summary": summary,
        }
        self.folder.finish("scored", scored, upstream, **metadata)
        return scored

    def evaluate(self, scored: DataFrame | None = None) -> DataFrame:
        """Stage 5: evaluate the given scored loans, defaulting to the saved `scored` table."""
        return evaluate(self.table("scored") if scored is None else scored, self.folder)

    def table(self, stage: str) -> DataFrame:
        """Read the output table of a finished stage."""
        return self.folder.read(stage)[0]

    def recover(self) -> DataFrame:
        """Complete the stages of an interrupted run and return their row counts for reconciliation.

        `reused` flags the stages that were not rebuilt. Counts must match across stages, since no
        stage should drop or duplicate a loan.
        """
        reused = self.complete_stages()
        tables = (
            self.table(stage).select(
                lit(index).alias("position"), policy.KEY, policy.LABEL
            )
            for index, stage in enumerate(STAGES)
        )
        grouped = reduce(DataFrame.union, tables).groupBy("position")
        return grouped.agg(
            name_at(STAGES).alias("stage"),
            name_at(STAGES).isin(reused).alias("reused"),
            count("*").alias("row_count"),
            count_distinct(policy.KEY).alias("distinct_loans"),
            F.sum(policy.LABEL).alias("defaults"),
        ).drop("position")

    def iv_summary(self) -> DataFrame | None:
        """Return the selected `(feature, iv)` rows by descending IV, or None without a WoE stage."""
        receipt = self.folder.receipt("woe")
        return self._iv_table(receipt.facts["ivs"]) if receipt else None

    def test_loans(self) -> int:
        """Return the number of rows in the test set."""
        return self._facts("scored")["test_loans"]

    def binned(self) -> list[BinCounts]:
        """Return the WoE stage's bins for all candidates, selected or not, by descending IV."""
        return counts_from_json(self._facts("woe")["binned"])

    def model(self) -> CreditModel:
        """Build a model for scoring new raw loans from the parameters fitted in stages 1-4."""
        if unfinished := STAGES[len(self.finished_stages()) :]:
            raise MissingInputError(
                f"The '{unfinished[0]}' stage is missing or out of date."
            )
        return model_from_json(
            {
                "cleaning": self._facts("cleaned")["cleaning"],
                "caps": self._facts("features")["caps"],
                "information_values": self._facts("woe")["ivs"],
                "scorecard": self._facts("scored")["scorecard"],
            }
        )

    def _facts(self, stage: str) -> dict:
        return self.folder.require(stage).facts

    def _iv_table(self, ivs: dict[str, float]) -> DataFrame:
        return create_local_df(self.spark, ivs.items(), "feature string, iv double")
