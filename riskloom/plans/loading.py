"""Load the typed loan and score tables in a data directory.

Tables are sorted or partitioned by the lookup columns that a database would index. Rejected rows
are appended to quarantine tables with a reason and timestamp, so nothing is silently dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, localtimestamp

from riskloom import policy
from riskloom.errors import OutputConflictError
from riskloom.functions.scores import risk_tier
from riskloom.operators.cleaning import closed_loans, modelling_columns
from riskloom.operators.conforming import (
    merge_loans,
    validate_loans,
    validate_predictions,
)
from riskloom.operators.frames import (
    conform_to_schema,
    create_local_df,
    require_columns,
)
from riskloom.operators.ordering import with_row_number
from riskloom.operators.scorecard import Scorecard, fit_scale
from riskloom.schemas import LOAN_TABLE, SCORE_TABLE, to_ddl
from riskloom.session import run_concurrently
from riskloom.sources import storage
from riskloom.sources.tables import read_parquet, save_parquet, table_path

LOANS = "loan_applications"
SCORES = "scored_results"
RESERVATIONS_DIR = "_score_batches"


def load_loans(raw: DataFrame, data_dir: str) -> DataFrame:
    """Append new closed loans to the loan table, creating it if needed, and return the table."""
    require_columns(raw, [policy.KEY])
    spark = raw.sparkSession
    path = table_path(data_dir, LOANS)
    schema = to_ddl({**LOAN_TABLE, "created_at": "timestamp_ntz"})

    accepted, rejected = validate_loans(modelling_columns(closed_loans(raw)))
    if storage.exists(spark, path):
        accepted = accepted.join(
            read_parquet(spark, path, schema), policy.KEY, "left_anti"
        )
    # Sorting lets filters on the label and grade skip data using Parquet statistics.
    rows = accepted.withColumn("created_at", localtimestamp())
    writer = rows.sortWithinPartitions(policy.LABEL, "grade").write.mode("append")
    run_concurrently(
        spark,
        lambda: writer.parquet(path),
        lambda: _quarantine_rows(rejected, table_path(data_dir, "rejected_loans")),
    )
    return read_parquet(spark, path, schema)


def upsert_loans(loans: DataFrame, raw: DataFrame, data_dir: str) -> DataFrame:
    """Upsert a raw export into `loans` and write the resulting loan table to another directory.

    The original table is not modified, so a failed merge loses no data and is safe to retry.
    """
    require_columns(raw, [policy.KEY, "exported_at"])
    merged = merge_loans(loans, closed_loans(raw))
    return save_parquet(merged, table_path(data_dir, LOANS))


def copy_scores(history: DataFrame, data_dir: str) -> None:
    """Initialise the score table with a copy of `history`, or resume an interrupted copy."""
    spark = history.sparkSession
    marker_path = f"{table_path(data_dir, SCORES)}/_COPIED"
    if storage.exists(spark, marker_path):
        return
    append_scores(
        history.join(_read_scores_or_empty(spark, data_dir), "score_id", "left_anti"),
        data_dir,
    )
    storage.write_text(spark, marker_path, "")


def load_scores(predictions: DataFrame, loans: DataFrame, data_dir: str) -> DataFrame:
    """Score a batch of predictions, append it to the score table, and return its stored rows.

    Scores are scaled using the batch's own range. The load is idempotent: score IDs are reserved
    under the batch's content fingerprint before any score is written, so a retry appends only the
    missing rows. IDs continue from the current maximum, so concurrent loads into the same table
    are not safe.
    """
    spark = predictions.sparkSession
    reservations = _read_reservations(predictions.sparkSession, data_dir)
    accepted, rejected = validate_predictions(predictions, loans)
    scale, (row_count, accepted_hash), (_, rejected_hash) = run_concurrently(
        spark,
        lambda: fit_scale(accepted),
        lambda: _fingerprint(accepted),
        lambda: _fingerprint(rejected),
    )
    last_id = reservations.get(accepted_hash + rejected_hash)
    if last_id is None:
        last_id = _get_max_score_id(spark, data_dir) + row_count
        _quarantine_rows(rejected, table_path(data_dir, "rejected_predictions"))
        storage.write_text(
            spark,
            f"{data_dir}/{RESERVATIONS_DIR}/{accepted_hash}{rejected_hash}={last_id}",
            "",
        )

    batch = accepted.select(policy.KEY, "predicted_proba")
    with_ids = with_row_number(
        batch, "score_id", batch.columns, start=last_id - row_count + 1
    )
    in_batch = col("score_id").between(last_id - row_count + 1, last_id)
    new_rows = with_ids.join(
        _read_scores_or_empty(spark, data_dir).filter(in_batch), "score_id", "left_anti"
    )
    append_scores(
        scale.apply(new_rows).withColumn("scored_at", localtimestamp()), data_dir
    )
    return read_scores(spark, data_dir).filter(in_batch)


def score_new_loans(loans: DataFrame, scorecard: Scorecard, data_dir: str) -> DataFrame:
    """Append a score for each unscored loan and return the full score table."""
    spark = loans.sparkSession
    unscored = loans.join(
        _read_scores_or_empty(spark, data_dir), policy.KEY, "left_anti"
    )
    scored = scorecard.score(unscored).select(
        policy.KEY, "credit_score", "predicted_proba"
    )
    with_ids = with_row_number(
        scored, "score_id", start=_get_max_score_id(spark, data_dir) + 1
    )
    append_scores(with_ids.withColumn("scored_at", localtimestamp()), data_dir)
    return read_scores(spark, data_dir)


def append_scores(scores: DataFrame, data_dir: str) -> None:
    """Append scores with assigned IDs, partitioned by risk tier and sorted by credit score."""
    spark = scores.sparkSession
    path = table_path(data_dir, SCORES)
    if storage.is_file(spark, path) or storage.exists(spark, f"{path}/*.parquet"):
        raise OutputConflictError(
            f"Not appending to {path}: it is not partitioned by tier."
        )
    rows = conform_to_schema(
        scores.withColumn("risk_tier", risk_tier(col("credit_score"))), SCORE_TABLE
    )
    writer = rows.sortWithinPartitions("risk_tier", "credit_score").write.partitionBy(
        "risk_tier"
    )
    writer.parquet(path, mode="append")


def read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the score table from `data_dir`."""
    return read_parquet(
        spark, table_path(data_dir, SCORES), to_ddl(SCORE_TABLE)
    ).select(*SCORE_TABLE)


def _read_scores_or_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the score table, or return an empty DataFrame if it does not exist yet."""
    if storage.exists(spark, table_path(data_dir, SCORES)):
        return read_scores(spark, data_dir)
    return create_local_df(spark, [], to_ddl(SCORE_TABLE))


def _read_reservations(spark: SparkSession, data_dir: str) -> dict[str, int]:
    """Map the fingerprint of each started batch to its last reserved score ID."""
    paths = storage.glob_paths(spark, f"{data_dir}/{RESERVATIONS_DIR}/*")
    entries = (path.rpartition("/")[2].split("=") for path in paths)
    return {fingerprint: int(last_id) for fingerprint, last_id in entries}


def _fingerprint(rows: DataFrame) -> tuple[int, str]:
    """Return the row count and an order-independent hash. Assumes the rows are distinct."""
    count, digest = rows.selectExpr("count(*)", "bit_xor(xxhash64(*))").first()
    return count, f"{(digest or 0) % 2**64:016x}"


def _get_max_score_id(spark: SparkSession, data_dir: str) -> int:
    (max_stored_id,) = (
        _read_scores_or_empty(spark, data_dir).agg(F.max("score_id")).first()
    )
    return max([max_stored_id or 0, *_read_reservations(spark, data_dir).values()])


def _quarantine_rows(rejected: DataFrame, path: str) -> None:
    rejected.withColumn("rejected_at", localtimestamp()).write.parquet(
        path, mode="append"
    )
