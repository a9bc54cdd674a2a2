"""Model persistence: a full credit model as one JSON file, or a scorecard as two Parquet tables."""

import json
import math
from collections.abc import Iterable, Mapping
from dataclasses import asdict
from itertools import count, groupby, pairwise
from operator import attrgetter

from pyspark.sql import DataFrame, SparkSession

from riskloom import policy
from riskloom.errors import MissingInputError
from riskloom.operators.bins import BinCounts, FeatureBins
from riskloom.operators.cleaning import CleaningRules, ColumnRule
from riskloom.operators.credit_model import CreditModel
from riskloom.operators.frames import collect_small, create_local_df
from riskloom.operators.logistic import LogisticModel
from riskloom.operators.scorecard import Scorecard, ScoreScale
from riskloom.sources import storage
from riskloom.sources.tables import read_parquet, save_parquet, table_path

BINS_SCHEMA = "feature string, bin_no int, lo double, hi double, woe double"
PARAMS_SCHEMA = "param string, param_value double"


def save_model(spark: SparkSession, model: CreditModel, path: str) -> None:
    """Write the model as JSON, which is human-readable and round-trips doubles exactly."""
    storage.write_text(spark, path, json.dumps(asdict(model), indent=2))


def load_model(spark: SparkSession, path: str) -> CreditModel:
    """Load a model written by `save_model`."""
    return model_from_json(json.loads(storage.read_text(spark, path)))


def model_from_json(data: Mapping) -> CreditModel:
    """Deserialize a credit model from parsed JSON."""
    scorecard = data["scorecard"]
    model = LogisticModel(**scorecard["model"])
    scale = ScoreScale(**scorecard["scale"])
    return CreditModel(
        cleaning_from_json(data["cleaning"]),
        data["caps"],
        Scorecard(bins_from_json(scorecard["bins"]), model, scale),
        data["information_values"],
    )


def cleaning_from_json(data: Mapping) -> CleaningRules:
    """Deserialize cleaning rules from parsed JSON."""
    return CleaningRules(tuple(ColumnRule(**rule) for rule in data["rules"]))


def bins_from_json(records: Iterable[Mapping]) -> tuple[FeatureBins, ...]:
    """Deserialize feature bins from parsed JSON."""
    return tuple(
        FeatureBins(
            rec["feature"],
            tuple(rec["cuts"]),
            tuple(rec["woes"]),
            tuple(rec["numbers"]),
        )
        for rec in records
    )


def counts_from_json(records: Iterable[Mapping]) -> list[BinCounts]:
    """Deserialize bin counts from parsed JSON."""
    return [
        BinCounts(
            **{**rec, **{name: tuple(rec[name]) for name in ("cuts", "goods", "bads")}}
        )
        for rec in records
    ]


def bins_from_table(bins_df: DataFrame) -> tuple[FeatureBins, ...]:
    """Build feature bins from one row per bin. Each feature's bins must cover all real numbers.

    Tables are unordered, so standard scorecard features come first, then any others sorted by name.
    """
    rows = sorted(
        collect_small(bins_df, "scorecard bins"), key=attrgetter("feature", "lo", "hi")
    )
    features = []
    for feature, feature_rows in groupby(rows, attrgetter("feature")):
        bin_numbers, lower_bounds, woes = zip(
            *map(attrgetter("bin_no", "lo", "woe"), feature_rows)
        )
        features.append(FeatureBins(feature, lower_bounds[1:], woes, bin_numbers))
    sort_order = {name: index for index, name in enumerate(policy.SCORECARD_FEATURES)}
    return tuple(
        sorted(features, key=lambda bins: sort_order.get(bins.feature, len(sort_order)))
    )


def read_bins(spark: SparkSession, data_dir: str) -> tuple[FeatureBins, ...]:
    """Read feature bins from the `scorecard_bins` table in `data_dir`."""
    return bins_from_table(
        read_parquet(spark, table_path(data_dir, "scorecard_bins"), BINS_SCHEMA)
    )


def read_scorecard(spark: SparkSession, data_dir: str) -> Scorecard:
    """Read a scorecard from the `scorecard_bins` and `scorecard_params` tables in `data_dir`."""
    feature_bins = read_bins(spark, data_dir)
    params_df = read_parquet(
        spark, table_path(data_dir, "scorecard_params"), PARAMS_SCHEMA
    )
    params = dict(collect_small(params_df, "scorecard parameters"))
    try:
        coefficients = {
            bins.encoded_column: params[bins.feature] for bins in feature_bins
        }
        model = LogisticModel(coefficients, params["intercept"])
        return Scorecard(
            feature_bins, model, ScoreScale(params["raw_min"], params["raw_max"])
        )
    except KeyError as exc:
        raise MissingInputError(
            f"The saved scorecard lacks the parameter {exc}"
        ) from None


def save_scorecard(
    spark: SparkSession, scorecard: Scorecard, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Overwrite the two tables used by `read_scorecard` and read them back from storage."""
    bin_rows, param_rows = [], []
    for bins in scorecard.bins:
        edges = pairwise([-math.inf, *bins.cuts, math.inf])
        numbered_bins = zip(bins.numbers or count(1), edges, bins.woes)
        bin_rows += [
            (bins.feature, bin_no, lo, hi, woe)
            for bin_no, (lo, hi), woe in numbered_bins
        ]
        param_rows.append(
            (bins.feature, scorecard.model.coefficients[bins.encoded_column])
        )
    param_rows += [
        ("intercept", scorecard.model.intercept),
        *asdict(scorecard.scale).items(),
    ]

    def save_table(name: str, rows: list[tuple], schema: str) -> DataFrame:
        return save_parquet(
            create_local_df(spark, rows, schema), table_path(data_dir, name)
        )

    bins_df = save_table("scorecard_bins", bin_rows, BINS_SCHEMA)
    return bins_df, save_table("scorecard_params", param_rows, PARAMS_SCHEMA)
