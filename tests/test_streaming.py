"""Test that streaming results match batch results regardless of arrival order or restarts."""

import os
import shutil
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from riskloom.errors import MissingInputError
from riskloom.queries.catalog import QUERIES
from riskloom.sources.tables import stream_parquet, table_path
from riskloom.streaming import jobs
from riskloom.streaming.sink import KeyedTable
from tests.datasets import NOON
from tests.support import assert_matches_sql, collect_sorted_rows, table

STREAMED_TABLES = {
    "stream_score_open_loans": "raw_loans",
    "stream_monthly_default_trend": "raw_loans",
    "stream_latest_scores": "scored_results",
    "stream_daily_tier_mix": "scored_results",
    "stream_model_monitor": "scored_results",
}


@pytest.fixture
def crash_after_a_write(monkeypatch):
    """Return a function that injects one failure between a table write and Spark's batch commit."""

    def inject_failure():
        def wrap_with_failure(write):
            def write_then_fail(*args):
                monkeypatch.undo()
                write(*args)
                raise ConnectionError("made-up loss of the cluster")

            return write_then_fail

        for method in ("upsert", "replace"):
            monkeypatch.setattr(
                KeyedTable, method, wrap_with_failure(getattr(KeyedTable, method))
            )

    return inject_failure


def simulate_crash_before_commit(spark, name, data_dir, output_dir):
    """Run the second batch, then delete its commit log entry so it is written but uncommitted."""
    QUERIES[name](spark, data_dir, output_dir)
    for commit_file in Path(output_dir, "checkpoint", "commits").glob("*1*"):
        commit_file.unlink()


@pytest.mark.parametrize(("name", "streamed"), STREAMED_TABLES.items())
def test_output_is_exactly_once_with_restarts_crash_and_backdated_files(
    spark, awkward_dir, tmp_path, crash_after_a_write, name, streamed
):
    input_dir = str(tmp_path / "data")
    output_dir = str(tmp_path / "output")
    shutil.copytree(
        awkward_dir, input_dir, ignore=shutil.ignore_patterns(f"{streamed}.*")
    )
    landing_dir = Path(table_path(input_dir, streamed))
    landing_dir.mkdir()

    for index, file in enumerate(
        sorted(Path(table_path(awkward_dir, streamed)).iterdir())
    ):
        mtime = time.time() - index * 90 * 86_400
        os.utime(shutil.copy(file, landing_dir), (mtime, mtime))
        if index == 1 and name == "stream_score_open_loans":
            simulate_crash_before_commit(spark, name, input_dir, output_dir)
        elif index == 1:
            crash_after_a_write()
            with pytest.raises(StreamingQueryException, match="made-up loss"):
                QUERIES[name](spark, input_dir, output_dir)
        else:
            result = QUERIES[name](spark, input_dir, output_dir)
    assert_matches_sql(result, awkward_dir, name)


def test_monthly_trend_retracts_reopened_loans_and_ignores_stale_updates(
    spark, tmp_path
):
    ddl = (
        "loan_id bigint, loan_status string, issue_d string, exported_at timestamp_ntz"
    )
    exports = [
        [(1, "Charged Off", "Jan-2018", NOON), (2, "Fully Paid", "Feb-2018", NOON)],
        [
            (1, "Current", "Jan-2018", NOON.replace(day=2)),
            (2, "Charged Off", "Mar-2018", None),
        ],
    ]
    landing_dir = str(tmp_path / "inbox")
    for rows in exports:
        table(spark, rows, ddl, partitions=1).write.parquet(landing_dir, mode="append")
    raw_loans = stream_parquet(spark, landing_dir, files_per_batch=1)
    job = jobs.maintain_monthly_default_trend(
        raw_loans, str(tmp_path / "output"), interval="1 second"
    )
    try:
        job.query.processAllAvailable()
        assert collect_sorted_rows(job.read()) == [("2018-02", 1, 0, 0)]
    finally:
        job.query.stop()


def test_monitor_includes_loans_booked_after_stream_start(spark, tmp_path):
    loans_dir = str(tmp_path / "loans")
    landing_dir = str(tmp_path / "inbox")

    def append_loan_and_score(loan_id):
        ddl = "loan_id bigint, credit_score int, predicted_proba double, scored_at timestamp_ntz"
        loan_df = table(
            spark, [(loan_id, loan_id % 2)], "loan_id bigint, bad_loan int", 1
        )
        loan_df.write.parquet(loans_dir, mode="append")
        table(spark, [(loan_id, 700, 0.2, NOON)], ddl, 1).write.parquet(
            landing_dir, mode="append"
        )

    append_loan_and_score(1)
    scores = stream_parquet(spark, landing_dir)
    job = jobs.monitor_model(
        scores, loans_dir, str(tmp_path / "output"), interval="1 second"
    )
    try:
        job.query.processAllAvailable()
        append_loan_and_score(2)
        job.query.processAllAvailable()
        assert collect_sorted_rows(job.read().select("scores", "defaults")) == [(2, 1)]
    finally:
        job.query.stop()


@pytest.mark.parametrize(
    ("rewrite_share", "full", "gathered"), [(3.5, 2, 0), (100, 1, 1)]
)
def test_compaction_and_replay_preserve_keyed_table_contents(
    spark, tmp_path, rewrite_share, full, gathered
):
    keyed_table = KeyedTable(str(tmp_path), ["k"], rewrite_share, max_layers=3)
    expected = {}
    with pytest.raises(MissingInputError):
        keyed_table.read(spark)
    for batch_id in (0, 1, 2, 3, 3, 4):
        changes = {0: batch_id, batch_id + 1: None}
        keyed_table.upsert(
            table(spark, changes.items(), "k int, v int", partitions=1), batch_id
        )
        expected |= changes
        assert collect_sorted_rows(keyed_table.read(spark)) == sorted(expected.items())
    assert len(list(tmp_path.glob("*-full"))) == full
    assert len(list(tmp_path.glob("*-gathered"))) == gathered
    assert collect_sorted_rows(keyed_table.before(spark, 2)) == [
        (0, 1),
        (1, None),
        (2, None),
    ]
    with pytest.raises(MissingInputError, match="5-changes"):
        keyed_table.upsert(table(spark, [], "k int, v int"), 6)
