"""Publish the datasets that the portfolio dashboard imports."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from riskloom.operators import portfolio
from riskloom.operators.decisions import decile_table
from riskloom.operators.frames import create_local_df, require_columns
from riskloom.operators.woe import feature_importance
from riskloom.session import run_concurrently, cut_lineage
from riskloom.sources import storage
from riskloom.sources.stages import StageFolder

log = logging.getLogger(__name__)

# Combined input schema of the optional datasets, used to build their header-only output.
OPTIONAL_INPUTS = "feature string, iv double, grade string, home_ownership string, credit_score int, bad_loan int"


def publish_dashboard(
    scored: DataFrame, iv_summary: DataFrame | None, output_dir: str
) -> DataFrame:
    """Overwrite each dataset's subfolder with a single CSV file that includes a header.

    A dataset whose input is missing is skipped with a warning, and any previous output for it is
    replaced with a header-only file. Returns a manifest of the published datasets with their row
    counts, obtained by reading the written files back.
    """
    require_columns(scored, ["loan_id", "bad_loan", "credit_score"])
    spark = scored.sparkSession
    output = StageFolder(spark, output_dir, "csv")
    group_cols = [
        name for name in ("grade", "home_ownership") if name in scored.columns
    ]
    score_agg = cut_lineage(portfolio.aggregate_by_score(scored, group_cols))
    datasets = {
        "kpi_summary": (portfolio.kpi_summary, score_agg),
        "risk_tier_summary": (portfolio.risk_tier_summary, score_agg),
        "score_distribution": (portfolio.score_distribution, score_agg),
        "decile_analysis": (decile_table, scored),
        "iv_feature_importance": (feature_importance, iv_summary),
        "grade_analysis": (
            portfolio.grade_analysis,
            score_agg if "grade" in group_cols else None,
        ),
        "home_ownership_analysis": (
            portfolio.home_ownership_analysis,
            score_agg if "home_ownership" in group_cols else None,
        ),
        "scored_sample": (_single_partition_sample, scored),
    }

    def publish(
        name: str, transform: Callable[[DataFrame], DataFrame], source: DataFrame
    ) -> tuple:
        return name, output.save(name, transform(source).coalesce(1)).count()

    jobs = []
    for name, (transform, source) in datasets.items():
        if source is not None:
            jobs.append(partial(publish, name, transform, source))
            continue
        log.warning("Skipping the %s dataset: its input is absent", name)
        if storage.exists(spark, output.path(name)):
            publish(name, transform, create_local_df(spark, [], OPTIONAL_INPUTS))
    return create_local_df(
        spark, run_concurrently(spark, *jobs), "dataset string, row_count bigint"
    )


def _single_partition_sample(scored: DataFrame) -> DataFrame:
    """Return the fixed-size sample in one partition.

    Uses `repartition` because `coalesce` would scan all loans in a single task.
    """
    return portfolio.scored_sample(scored).repartition(1)
