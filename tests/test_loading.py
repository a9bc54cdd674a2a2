"""Tests for the output and idempotency of loads, upserts and dashboard publishing."""

import itertools
import logging
import math
from datetime import datetime
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from riskloom.errors import OutputConflictError
from riskloom.plans import loading
from riskloom.plans.dashboard import publish_dashboard
from riskloom.queries import reports
from riskloom.sources.tables import read_table
from tests.support import collect_sorted_rows, run_reference_sql, table

RAW_SCHEMA = """loan_id bigint, loan_status string, total_pymnt double, grade string,
    exported_at timestamp_ntz"""
EARLY = datetime(2019, 1, 1)
LATE = datetime(2019, 2, 1)


def test_load_rounds_deduplicates_and_records_rejection_reasons(spark, tmp_path):
    rows = [
        (1, "Fully Paid", 2.675, "A", EARLY),
        (2, "Fully Paid", 1.001, "B", EARLY),
        (2, "Fully Paid", 1.004, "B", LATE),
        (3, "Fully Paid", 5.0, "C", EARLY),
        (3, "Charged Off", 5.0, "C", LATE),
        (4, "Charged Off", 1e12, "D", EARLY),
        (4, "Charged Off", math.nan, "D", LATE),
        (5, "Fully Paid", 1.0, "AAA", EARLY),
        (6, "Current", 1.0, "A", EARLY),
        (None, "Fully Paid", 1.0, "A", EARLY),
    ]
    loaded_df = loading.load_loans(table(spark, rows, RAW_SCHEMA), str(tmp_path))
    expected_payments = {1: Decimal("2.68"), 2: Decimal("1.00"), 4: None}
    assert collect_sorted_rows(loaded_df.select("loan_id", "total_pymnt")) == list(
        expected_payments.items()
    )
    assert loaded_df.where("created_at IS NULL").isEmpty()

    rejected_df = read_table(spark, str(tmp_path), "rejected_loans")
    assert collect_sorted_rows(rejected_df.select("loan_id", "reason")) == [
        *[(3, "loan_id: unique")] * 2,
        (4, "total_pymnt: range"),
        (5, "grade: width"),
        (None, "loan_id: not_null"),
    ]


def test_repeated_load_inserts_only_new_loans(spark, tmp_path):
    first_batch = [(1, "Fully Paid", 1.0, "A", EARLY)]
    second_batch = [
        (1, "Fully Paid", 9.0, "G", LATE),
        (2, "Fully Paid", 2.0, "B", LATE),
    ]
    for batch in (first_batch, second_batch, second_batch):
        loaded_df = loading.load_loans(table(spark, batch, RAW_SCHEMA), str(tmp_path))
    assert collect_sorted_rows(loaded_df.select("loan_id", "grade")) == [
        (1, "A"),
        (2, "B"),
    ]


def test_upsert_updates_only_outcome_columns_and_is_idempotent(spark, tmp_path):
    existing_rows = [
        (1, "Fully Paid", 1.0, "A", EARLY),
        (2, "Fully Paid", 2.0, "B", EARLY),
    ]
    update_rows = [
        (1, "Charged Off", 0.5, "G", LATE),
        (1, "Fully Paid", 9.0, "G", None),
    ]
    source_df = table(
        spark, [*update_rows, (3, "Fully Paid", 3.0, "C", LATE)], RAW_SCHEMA
    )
    target_df = loading.load_loans(
        table(spark, existing_rows, RAW_SCHEMA), str(tmp_path / "booked")
    )

    merged_df = loading.upsert_loans(target_df, source_df, str(tmp_path / "once"))
    assert collect_sorted_rows(
        merged_df.select("loan_id", "bad_loan", "grade", "merge_action")
    ) == [
        (1, 1, "A", "updated"),
        (2, 0, "B", "unchanged"),
        (3, 0, "C", "inserted"),
    ]
    rerun_df = loading.upsert_loans(merged_df, source_df, str(tmp_path / "twice"))
    assert collect_sorted_rows(rerun_df) == [
        (*row[:-1], "unchanged") for row in collect_sorted_rows(merged_df)
    ]
    with pytest.raises(OutputConflictError):
        loading.upsert_loans(merged_df, source_df, str(tmp_path / "once"))


@pytest.fixture
def interrupt_append(monkeypatch):
    """Return a helper that makes the nth `append_scores` call fail after a partial or empty write."""

    def inject_failure(fail_on_call, rows_to_write):
        call_counter = itertools.count(1)
        original_append = loading.append_scores

        def failing_append(scores, data_dir):
            if next(call_counter) != fail_on_call:
                return original_append(scores, data_dir)
            original_append(scores.limit(rows_to_write), data_dir)
            raise ConnectionError("made-up loss of the cluster")

        monkeypatch.setattr(loading, "append_scores", failing_append)

    return inject_failure


def test_append_scores_rejects_incompatible_table_layout(spark, tiny_dir, tmp_path):
    scores_df = read_table(spark, tiny_dir, "scored_results")
    scores_df.write.parquet(str(tmp_path / "scored_results.parquet"))
    with pytest.raises(OutputConflictError):
        loading.append_scores(scores_df, str(tmp_path))


def test_published_files_match_reference_sql_after_rerun(spark, tiny_dir, tmp_path):
    for _ in range(2):
        manifest = dict(
            reports.publish_dashboard_tables(spark, tiny_dir, str(tmp_path)).collect()
        )
    assert len(manifest) == 8
    for name, row_count in manifest.items():
        (csv_path,) = (tmp_path / name).glob("*.csv")
        published_pdf = pd.read_csv(csv_path, keep_default_na=False, na_values=[""])
        assert len(published_pdf) == row_count
        if name != "scored_sample":
            sort_key, expected_pdf = published_pdf.columns[0], run_reference_sql(
                tiny_dir, name
            )
            sorted_pdfs = (
                pdf.sort_values(sort_key, ignore_index=True)
                for pdf in (published_pdf, expected_pdf)
            )
            pd.testing.assert_frame_equal(*sorted_pdfs, check_dtype=False)


@pytest.mark.parametrize("rerun", [False, True])
def test_publish_skips_datasets_with_missing_inputs_and_clears_stale_rows(
    spark, tiny_dir, tmp_path, caplog, rerun
):
    if rerun:
        reports.publish_dashboard_tables(spark, tiny_dir, str(tmp_path))
    scored_df = read_table(spark, tiny_dir, "scored_loans").drop(
        "grade", "home_ownership"
    )
    with caplog.at_level(logging.WARNING):
        manifest = dict(publish_dashboard(scored_df, None, str(tmp_path)).collect())
    assert len(manifest) == 5
    for name in ("iv_feature_importance", "grade_analysis", "home_ownership_analysis"):
        assert name in caplog.text and name not in manifest
        csv_contents = [
            csv_path.read_text() for csv_path in tmp_path.glob(f"{name}/*.csv")
        ]
        assert csv_contents == rerun * [
            ",".join(run_reference_sql(tiny_dir, name).columns) + "\n"
        ]


def test_scored_sample_preserves_source_values(spark, awkward_dir):
    sample_pdf = (
        reports.scored_sample(spark, awkward_dir).toPandas().set_index("loan_id")
    )
    loans_pdf = run_reference_sql(awkward_dir, "tiered_loans").set_index("loan_id")
    assert sorted(sample_pdf.index) == sorted(loans_pdf.index)
    for name, values in sample_pdf.items():
        original = loans_pdf[name][sample_pdf.index]
        assert np.all((values == original) | (values.isna() & original.isna())), name
