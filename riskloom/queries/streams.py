"""Streaming jobs that process all currently available input.

Rerunning a job with the same `output_dir` resumes it and processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from riskloom.session import resolve_output_folder
from riskloom.sources.models import read_scorecard
from riskloom.sources.tables import stream_parquet, table_path
from riskloom.streaming import jobs


def stream_score_open_loans(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score open loans with the saved scorecard as their raw records arrive."""
    raw_stream = stream_parquet(spark, table_path(data_dir, "raw_loans"))
    scorecard = read_scorecard(spark, data_dir)
    return jobs.score_open_loans(
        raw_stream, scorecard, resolve_output_folder(spark, output_dir)
    ).final()


def stream_latest_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest score for each loan as scores arrive."""
    scores_stream = stream_parquet(spark, table_path(data_dir, "scored_results"))
    latest_scores = jobs.maintain_latest_scores(
        scores_stream, resolve_output_folder(spark, output_dir)
    )
    return latest_scores.final().drop("scored_at")


def stream_daily_tier_mix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each tier's daily volume and mean score as scores arrive."""
    scores_stream = stream_parquet(spark, table_path(data_dir, "scored_results"))
    return jobs.maintain_daily_tier_mix(
        scores_stream, resolve_output_folder(spark, output_dir)
    ).final()


def stream_monthly_default_trend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the default rate per issue month as loans close, change or reopen."""
    raw_stream = stream_parquet(spark, table_path(data_dir, "raw_loans"))
    return jobs.maintain_monthly_default_trend(
        raw_stream, resolve_output_folder(spark, output_dir)
    ).final()


def stream_model_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor approval rate and KS per scoring month against the known outcomes."""
    scores_stream = stream_parquet(spark, table_path(data_dir, "scored_results"))
    loans_path = table_path(data_dir, "loan_applications")
    return jobs.monitor_model(
        scores_stream, loans_path, resolve_output_folder(spark, output_dir)
    ).final()
