"""Test file readers and writers. All file contents, including malformed lines, are synthetic."""

import csv
import math
import re
from datetime import date, datetime
from decimal import Decimal
from unittest.mock import Mock

import pytest

from riskloom import session
from riskloom.errors import (
    MalformedInputError,
    OutputConflictError,
    RiskloomError,
)
from riskloom.sources.csv_files import read_csv, save_csv
from riskloom.sources.raw_loans import read_raw_loans
from riskloom.sources.stages import StageFolder
from riskloom.sources.tables import read_table, save_parquet
from tests.datasets import FREE_TEXT
from tests.support import collect_sorted_rows, table


def make_lines_df(spark, **files):
    rows = [
        (name, *line)
        for name, lines in files.items()
        for line in enumerate(lines, start=1)
    ]
    return table(spark, rows, "file_name string, line_no bigint, line_text string")


def test_csv_round_trip_preserves_values_of_each_type(spark, tmp_path):
    texts = [*filter(None, FREE_TEXT), " 36 months ", "𝒜,ж", "x" * 100_000, None]
    timestamp = datetime(2019, 9, 29, 2, 30, 0, 123456)
    rows = [
        (text, 0.1 + 0.2, 2**63 - 1, Decimal("1.50"), timestamp.date(), timestamp)
        for text in texts
    ]
    rows.append((None, 5e-324, None, None, date(2010, 1, 1), None))
    df = table(
        spark,
        rows,
        "t string, x double, n bigint, d decimal(6,2), a date, b timestamp_ntz",
    )
    assert collect_sorted_rows(
        save_csv(df, str(tmp_path / "out"))
    ) == collect_sorted_rows(df)


def test_csv_round_trip_converts_nan_and_empty_string_to_null(spark, tmp_path):
    df = table(spark, [(1, "", math.nan)], "id int, t string, x double")
    assert collect_sorted_rows(save_csv(df, str(tmp_path / "out"))) == [(1, None, None)]


@pytest.mark.parametrize("save", [save_csv, save_parquet])
def test_save_overwrites_previous_output_but_not_input_or_unrelated_files(
    spark, tmp_path, save
):
    save(spark.range(5), str(tmp_path))
    saved = save(spark.range(2), str(tmp_path))
    with pytest.raises(OutputConflictError, match="input"):
        save(saved.limit(1), str(tmp_path))
    assert saved.count() == 2

    notes = tmp_path / "notes.txt"
    notes.write_text("keep me")
    for path in (tmp_path, notes):
        with pytest.raises(OutputConflictError):
            save(spark.range(1), str(path))
    assert notes.read_text() == "keep me"


def test_schema_is_inferred_from_all_rows(spark, tmp_path):
    path = tmp_path / "loans.csv"
    path.write_text("n,x,t,e.mpty\n" + "1,2,3,NA\n" * 3000 + "n/a,2.5,45%,\n")
    loans, _ = read_csv(spark, str(path))
    assert [dtype for _, dtype in loans.dtypes] == [
        "bigint",
        "double",
        "string",
        "double",
    ]
    assert set(collect_sorted_rows(loans)) == {
        (1, 2.0, "3", None),
        (None, 2.5, "45%", None),
    }


@pytest.mark.parametrize(
    ("title", "multiline"), [('"a ""b"", c"', False), ('"a\nb"', True)]
)
def test_csv_file_is_split_across_tasks_unless_multiline(
    spark, configure, tmp_path, title, multiline
):
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    path = tmp_path / "loans.csv"
    path.write_text("id,title\n" + "".join(f"{n},{title}\n" for n in range(500)))
    loans, _ = read_csv(
        spark, str(path), {"title": "string", "absent": "double"}, multiline
    )
    assert collect_sorted_rows(loans) == [tuple(*csv.reader([title]))] * 500
    assert (len(loans.inputFiles()) == 1) == multiline


@pytest.mark.parametrize(
    ("title", "reason"),
    [
        ('"open', "broken quoting"),
        ('5" disk', "broken quoting"),
        ("a,b", "too many fields"),
    ],
)
def test_malformed_line_is_quarantined_without_affecting_other_rows(
    spark, configure, tmp_path, caplog, title, reason
):
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    lines = [f"{n},{title if n == 10 else 'clerk'}" for n in range(1000)]
    (tmp_path / "loans.csv").write_text("\r\n".join(["loan_id,emp_title", *lines, ""]))
    output = StageFolder(spark, str(tmp_path / "run"))
    loans = read_raw_loans(spark, str(tmp_path / "loans.csv"), output)
    assert sorted(loans.collect()) == [(n, "clerk") for n in range(1000) if n != 10]
    assert len(loans.inputFiles()) > 1
    rejected = spark.read.parquet(output.path("rejected_lines"))
    assert collect_sorted_rows(rejected.select("line_text", "reason")) == [
        (lines[10], reason)
    ]
    assert "Set aside 1 lines" in caplog.text


def test_multiline_csv_rejects_extra_fields_and_raises_on_unclosed_quote(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text('id,title\n1,"a\nb"\n2,c,d\n')
    loans, rejected = read_csv(spark, str(tmp_path), {"id": "int"}, multiline=True)
    assert collect_sorted_rows(loans) == [(1,)] and rejected.count() == 1
    (tmp_path / "b.csv").write_text('id,title\n3,"open\n4,e\n')
    with pytest.raises(MalformedInputError, match="b.csv has a quote"):
        read_csv(spark, str(tmp_path), multiline=True)


def test_read_csv_raises_on_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("dti,term\n1,36\n")
    (tmp_path / "b.csv").write_text("term,dti\n60,2\n")
    with pytest.raises(MalformedInputError, match="another header"):
        read_csv(spark, str(tmp_path))


def test_raw_loans_without_ids_get_sequential_ids(spark, tmp_path):
    (tmp_path / "loan.csv").write_text("url,dti,term\nx,1.5, 36 months\ny,junk,NULL\n")
    loans = read_raw_loans(spark, str(tmp_path)).select("loan_id", "dti", "term")
    assert collect_sorted_rows(loans) == [(1, 1.5, " 36 months"), (2, None, None)]


def mock_cluster_session(conf):
    context = Mock(master="yarn", getCheckpointDir=lambda: None)
    return Mock(conf=conf, sparkContext=context)


def test_cluster_output_defaults_to_configured_checkpoint_dir():
    spark = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    assert session.resolve_output_folder(spark).startswith("hdfs:///shared/")
    spark.sparkContext.setCheckpointDir.assert_called_with("hdfs:///shared")


def test_get_shared_root_raises_on_cluster_without_checkpoint_dir():
    with pytest.raises(RiskloomError, match="spark.checkpoint.dir"):
        session.get_shared_root(mock_cluster_session({}))
