"""Read the raw loan data for a training run."""

import logging

from pyspark.sql import DataFrame, SparkSession

from riskloom import policy
from riskloom.operators.ordering import with_row_number
from riskloom.schemas import RAW_LOAN
from riskloom.session import resolve_output_folder
from riskloom.sources import storage
from riskloom.sources.csv_files import read_csv
from riskloom.sources.stages import StageFolder
from riskloom.sources.tables import read_parquet, save_parquet

log = logging.getLogger(__name__)

RAW_CSV_TYPES = {policy.KEY: "bigint", **RAW_LOAN, "exported_at": "timestamp_ntz"}


def read_raw_loans(
    spark: SparkSession,
    path: str,
    output: StageFolder | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read loans from Parquet or from CSV with a header, as a single file or a directory.

    Sequential IDs are assigned if the ID column is missing. Malformed CSV lines are saved to
    `rejected_lines` in `output`, and a warning is logged.
    """
    basename = storage.require(spark, path).rstrip("/").rpartition("/")[2]
    if ".csv" not in basename.lower() and not storage.exists(spark, f"{path}/*.csv*"):
        return _ensure_loan_ids(read_parquet(spark, path))

    loans_df, rejected_df = read_csv(spark, path, RAW_CSV_TYPES, multiline)
    output = output or StageFolder(spark, resolve_output_folder(spark))
    if count := output.save("rejected_lines", rejected_df).count():
        hint = (
            ""
            if multiline
            else " If quoted values hold line breaks, read it as multi-line CSV."
        )
        log.warning(
            "Set aside %d lines in %s.%s", count, output.path("rejected_lines"), hint
        )
    return _ensure_loan_ids(loans_df)


def _ensure_loan_ids(raw_df: DataFrame) -> DataFrame:
    """Add sequential loan IDs if the ID column is missing.

    Loans with new IDs are saved as Parquet so that repeated scans during a fit can prune columns.
    """
    if policy.KEY in raw_df.columns:
        return raw_df
    return save_parquet(
        with_row_number(raw_df, policy.KEY), resolve_output_folder(raw_df.sparkSession)
    )
