"""Streaming jobs. Each writes its `table` and `checkpoint` under the given output directory.

No job uses a watermark, because rows can arrive months late and must still be counted. Results
therefore match a batch run over all rows, regardless of arrival order or micro-batch size. By
default a job processes the available data and stops; with an `interval` it keeps running.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from riskloom import policy
from riskloom.operators import history, monitoring
from riskloom.operators.cleaning import open_loans
from riskloom.operators.credit_model import CreditModel
from riskloom.operators.scorecard import Scorecard
from riskloom.sources.tables import read_parquet
from riskloom.streaming.sink import KeyedTable, build_key_filter


@dataclass(frozen=True)
class LiveTable:
    """A started streaming query and a function that reads its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def final(self) -> DataFrame:
        """Wait for the query to terminate, then read the output table."""
        self.query.awaitTermination()
        return self.read()


def score_open_loans(
    raw_df: DataFrame,
    model: Scorecard | CreditModel,
    output_dir: str,
    interval: str | None = None,
) -> LiveTable:
    """Append a score for each incoming open loan record. The query is stateless."""
    scored_df = model.score(open_loans(raw_df))
    output_df = scored_df.select(
        policy.KEY, "predicted_proba", "credit_score", "risk_tier"
    )
    path = f"{output_dir}/table"
    query = _start_query(
        output_df.writeStream.format("parquet").option("path", path),
        output_dir,
        interval,
    )
    return LiveTable(
        query, lambda: raw_df.sparkSession.read.schema(output_df.schema).parquet(path)
    )


def maintain_latest_scores(
    scores_df: DataFrame, output_dir: str, interval: str | None = None
) -> LiveTable:
    """Maintain the latest score for each loan.

    Each micro-batch is merged with the stored rows for its loans. A streaming aggregation would
    duplicate the table in the executors' state stores, with one row for every loan ever seen.
    """
    table = KeyedTable(f"{output_dir}/table", [policy.KEY])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(
            history.latest_scores(batch_df, table.touched_by(batch_df, batch_id)),
            batch_id,
        )

    query = _start_query(
        scores_df.writeStream.foreachBatch(process_batch), output_dir, interval
    )
    return LiveTable(query, lambda: table.read(scores_df.sparkSession))


def maintain_daily_tier_mix(
    scores_df: DataFrame, output_dir: str, interval: str | None = None
) -> LiveTable:
    """Maintain counts and averages per day and risk tier. State grows by five rows per day."""
    table = KeyedTable(f"{output_dir}/table", ["score_day", "risk_tier"])
    writer = history.daily_tier_mix(scores_df).writeStream.outputMode("update")
    query = _start_query(writer.foreachBatch(table.upsert), output_dir, interval)
    return LiveTable(query, lambda: table.read(scores_df.sparkSession))


def maintain_monthly_default_trend(
    raw_df: DataFrame, output_dir: str, interval: str | None = None
) -> LiveTable:
    """Maintain the default rate per issue month, using the latest version of each loan.

    A new version must retract the previous one's contribution, which a streaming aggregation cannot
    do. The latest versions are stored in a table instead, and each batch applies deltas to the counts.
    """
    loans_table = KeyedTable(f"{output_dir}/loans", [policy.KEY])
    trend_table = KeyedTable(f"{output_dir}/table", ["issue_month"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes_df = monitoring.detect_version_changes(
            batch_df, loans_table.touched_by(batch_df, batch_id)
        ).persist()
        try:
            loans_table.upsert(changes_df.select(policy.KEY, "version"), batch_id)
            trend_df = monitoring.apply_trend_changes(
                changes_df, trend_table.before(batch_df.sparkSession, batch_id)
            )
            trend_table.replace(trend_df, batch_id)
        finally:
            changes_df.unpersist()

    query = _start_query(
        monitoring.loan_versions(raw_df).writeStream.foreachBatch(process_batch),
        output_dir,
        interval,
    )
    return LiveTable(query, lambda: trend_table.read(raw_df.sparkSession))


def monitor_model(
    scores_df: DataFrame, loans_path: str, output_dir: str, interval: str | None = None
) -> LiveTable:
    """Maintain the approval rate and KS statistic per scoring month, using booked loan outcomes.

    The loan table is re-read for each batch to pick up newly booked loans, and is filtered to the
    batch's keys before the join. At most 200 rows of counts per month are carried between batches.
    """
    outcome_schema = (
        read_parquet(scores_df.sparkSession, loans_path)
        .select(policy.KEY, policy.LABEL)
        .schema
    )
    counts_table = KeyedTable(f"{output_dir}/counts", ["score_month", "point_no"])
    metrics_table = KeyedTable(f"{output_dir}/table", ["score_month"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        booked_df = read_parquet(batch_df.sparkSession, loans_path, outcome_schema)
        loans_df = booked_df.transform(build_key_filter(batch_df, [policy.KEY]))
        previous_df = counts_table.before(batch_df.sparkSession, batch_id)
        totals_df = counts_table.replace(
            monitoring.outcome_counts(batch_df, loans_df, previous_df), batch_id
        )
        metrics_table.replace(monitoring.monthly_metrics(totals_df), batch_id)

    input_df = scores_df.select(
        policy.KEY, "credit_score", "predicted_proba", "scored_at"
    )
    query = _start_query(
        input_df.writeStream.foreachBatch(process_batch), output_dir, interval
    )
    return LiveTable(query, lambda: metrics_table.read(scores_df.sparkSession))


def _start_query(
    writer: DataStreamWriter, output_dir: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(**trigger)
        .start()
    )
