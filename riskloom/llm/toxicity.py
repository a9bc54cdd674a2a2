"""Toxicity scoring with a convolutional classifier and per-language rejection thresholds."""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    floor,
    least,
    lit,
    map_from_arrays,
    octet_length,
    xxhash64,
)

from riskloom.llm.columns import column, text_or_empty
from riskloom.llm.convnet import ConvNet, TrainingConfig, train_network
from riskloom.operators.frames import collect_small, create_local_df, broadcast_if_small

DEFAULT_THRESHOLD = 0.5
SCORE_STEPS = 50
# A language with fewer labelled documents than this in either class uses the default threshold.
MIN_CALIBRATION_LABELS = 20


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network and the rejection threshold for each calibrated language."""

    network: ConvNet
    thresholds: Mapping[str, float]

    def apply(
        self, docs: DataFrame, text_col: str = "text", lang_col: str = "lang"
    ) -> DataFrame:
        """Add `score` (0 to 1, based only on the text), the language's `threshold` and `rejected`.

        No shuffle is required. Null text is scored as an empty string, and texts are never
        truncated. Null or unknown languages use a threshold of 0.5. Rows are scored independently,
        so ids and duplicates do not affect the scores. Empty input returns an empty DataFrame.
        """
        languages = lit(list(self.thresholds)).cast("array<string>")
        values = lit(list(self.thresholds.values())).cast("array<double>")
        lang_threshold = map_from_arrays(languages, values)[
            column(lang_col).cast("string")
        ]
        threshold = coalesce(lang_threshold, lit(DEFAULT_THRESHOLD))
        score = _score(self.network, text_or_empty(text_col))
        scored_df = docs.withColumns({"score": score, "threshold": threshold})
        return scored_df.withColumn("rejected", col("score") >= col("threshold"))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    sample_texts: int = 12_000,
    sample_bytes: int = 32 * 2**20,
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train the network on a bounded sample, then calibrate thresholds on all labelled documents.

    Texts are deduplicated and sampled by hash, without truncation. The sample is limited to
    `sample_texts` texts and `sample_bytes` bytes, and each class gets half of each limit.

    Null ids and labels other than 0 and 1 are ignored. An id with conflicting labels is treated as
    toxic, as is a training text with conflicting labels. If either class is missing, the network
    predicts a constant score.
    """
    label = column(label_col).cast("int")
    labels_by_id = labels.filter(label.isin(0, 1)).groupBy(column(id_col).alias("id"))
    labelled_df = docs.select(
        column(id_col).alias("id"),
        column(lang_col).cast("string").alias("lang"),
        text_or_empty(text_col).alias("text"),
    ).join(broadcast_if_small(labels_by_id.agg(F.max(label).alias("label"))), "id")

    sample = _sample_training_texts(labelled_df, sample_texts // 2, sample_bytes // 2)
    network = train_network(
        sample["text"].combine_chunks(), sample["label"].to_numpy(), training
    )
    scored_df = labelled_df.select(
        "lang", "label", _score(network, col("text")).alias("score")
    )
    return ToxicityModel(network, calibrate_thresholds(scored_df))


def calibrate_thresholds(scored_df: DataFrame) -> dict[str, float]:
    """Return the threshold that maximizes F1 for each language, given `(lang, label, score)` rows.

    Uses a grid search and breaks ties by choosing the threshold closest to 0.5.
    """
    score_bin = least(floor(col("score") * SCORE_STEPS), lit(SCORE_STEPS - 1))
    counts_df = (
        scored_df.filter(col("lang").isNotNull())
        .groupBy("lang", "label", score_bin)
        .count()
    )
    histograms = defaultdict(lambda: np.zeros((2, SCORE_STEPS)))
    for lang, label, bin_index, count in collect_small(counts_df, "scores by language"):
        histograms[lang][label, bin_index] = count

    grid = np.arange(1, SCORE_STEPS) / SCORE_STEPS
    thresholds = {}
    for lang, counts in sorted(histograms.items()):
        if counts.sum(axis=1).min() >= MIN_CALIBRATION_LABELS:
            false_positives, true_positives = np.cumsum(counts[:, :0:-1], axis=1)[
                :, ::-1
            ]
            f1 = (
                2
                * true_positives
                / (true_positives + false_positives + counts[1].sum())
            )
            thresholds[lang] = float(
                grid[np.lexsort((abs(grid - DEFAULT_THRESHOLD), -f1))[0]]
            )
    return thresholds


def _sample_training_texts(
    labelled_df: DataFrame, class_texts: int, class_bytes: int
) -> pa.Table:
    """Collect the `(text, label)` sample, selected by hash and size before any text is shuffled."""
    hashed_df = labelled_df.withColumn("draw", xxhash64("text"))
    sizes_df = hashed_df.groupBy("draw").agg(
        F.max("label").alias("label"),
        F.max(octet_length("text")).alias("bytes"),
        F.min(xxhash64("id")).alias("copy"),
    )
    eligible_df = sizes_df.filter(col("bytes") <= class_bytes)
    sample_keys = []
    for label in (0, 1):
        candidates = (
            eligible_df.filter(col("label") == label).orderBy("draw").take(class_texts)
        )
        within_budget = np.cumsum([row.bytes for row in candidates]) <= class_bytes
        sample_keys += [
            (row.draw, row.copy, label) for row in candidates[: within_budget.sum()]
        ]

    keys_df = create_local_df(
        labelled_df.sparkSession, sample_keys, "draw long, copy long, label int"
    )
    texts_df = hashed_df.select("draw", xxhash64("id").alias("copy"), "text")
    sample_df = texts_df.join(broadcast(keys_df), ["draw", "copy"]).dropDuplicates(
        ["draw"]
    )
    return sample_df.toArrow().sort_by("draw")


def _score(network: ConvNet, text: Column) -> Column:
    @arrow_udf("double")
    def toxicity_score(texts: pa.Array) -> pa.Array:
        return pa.array(network.scores(texts))

    return toxicity_score(text)
