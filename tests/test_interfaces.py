"""Tests for the CLI and the MLlib pipeline stages."""

import pytest
from pyspark.ml import Pipeline, PipelineModel

from riskloom import ml
from riskloom.cli import main
from riskloom.errors import InsufficientTrainingDataError
from riskloom.operators.cleaning import closed_loans, open_loans
from riskloom.operators.credit_model import fit_credit_model
from riskloom.queries.catalog import QUERIES
from riskloom.sources.tables import read_table, table_path
from tests.support import assert_matches_sql, assert_same_rows, run_duckdb_sql


@pytest.fixture
def riskloom(spark, capsys):
    """Return a helper that runs a CLI command, asserts that it succeeds and returns its stdout."""

    def run(*args):
        assert main(list(map(str, args))) == 0
        return capsys.readouterr().out

    return run


def test_cli_trains_publishes_and_scores(spark, riskloom, tiny_dir, tmp_path):
    raw_path = table_path(tiny_dir, "raw_loans")
    run_dir = tmp_path / "run"
    assert "approval_rate_pct" in riskloom("train", raw_path, run_dir, "--origination")
    assert "pymnt_woe" not in (run_dir / "model.json").read_text()

    assert "iv_feature_importance" in riskloom(
        "dashboard", run_dir, tmp_path / "dashboard"
    )
    assert len(list(tmp_path.glob("dashboard/*/*.csv"))) == 8

    riskloom("score", raw_path, run_dir / "model.json", tmp_path / "scores")
    scored_df = spark.read.parquet(str(tmp_path / "scores" / "scored_open_loans"))
    assert scored_df.count() == open_loans(spark.read.parquet(raw_path)).count()


def test_cli_runs_stages_individually_from_raw_files(riskloom, tiny_dir, tmp_path):
    input_dir = tmp_path / "inbox"
    run_dir = tmp_path / "run"
    input_dir.mkdir()
    files_sql = "SELECT file_name, list(line_text ORDER BY line_no) FROM loan_csv_lines GROUP BY 1"
    for name, lines in run_duckdb_sql(tiny_dir, files_sql).fetchall():
        (input_dir / name).write_text("\n".join(lines))

    assert "bad_loan" in riskloom("intake", input_dir, run_dir)
    assert "loan_to_income" in riskloom("engineer", run_dir)
    assert "last_pymnt_amnt" in riskloom(
        "encode", run_dir, "--trend", "monotone", "--iv-floor", 0.5
    )
    assert "risk_tier" in riskloom("fit", run_dir, "--format", "csv")
    assert "gini" in riskloom("evaluate", run_dir)
    assert "macro avg" in riskloom("report", run_dir, "--format", "csv")
    assert "raw_max" in riskloom("export", run_dir, tmp_path / "data")


def test_cli_profiles_all_columns_of_raw_file(spark, riskloom, tmp_path):
    # Synthetic columns that are not in any schema. Column n is missing in the first n records.
    header = ",".join(f"extra_{n}" for n in range(145))
    records = [
        ",".join("NA" if row < n else "x" for n in range(145)) for row in range(10)
    ]
    (tmp_path / "wide.csv").write_text("\n".join([header, '"open', *records]))
    assert "too_sparse" in riskloom("profile", tmp_path / "wide.csv", tmp_path / "out")

    profile_df, preview_df = (
        spark.read.parquet(str(tmp_path / "out" / name))
        for name in ("profile", "first_records")
    )
    expected = [
        (f"extra_{n}", n + 1, 145, 10, 1, min(n, 10), min(n, 10) / 10, n > 4)
        for n in range(145)
    ]
    assert profile_df.drop("file_name").orderBy("column_no").collect() == expected
    third_column_df = (
        preview_df.filter("column_name = 'extra_2'")
        .select("line_no", "value")
        .orderBy("line_no")
    )
    assert third_column_df.collect() == [
        (3, None),
        (4, None),
        (5, "x"),
        (6, "x"),
        (7, "x"),
    ]


def test_cli_lists_prints_and_saves_queries(spark, riskloom, tiny_dir, tmp_path):
    assert len(riskloom("list").splitlines()) == len(QUERIES)
    assert "Near Prime" in riskloom(
        "query", tiny_dir, "tier_outcomes", "--save", tmp_path
    )
    assert_matches_sql(spark.read.parquet(str(tmp_path)), tiny_dir, "tier_outcomes")


def test_cli_sql_exposes_tables_with_risk_tiers(riskloom, tiny_dir):
    statement = "SELECT max(risk_tier) FROM scored_results JOIN loan_applications USING (loan_id)"
    assert "Super Prime" in riskloom("sql", tiny_dir, statement)


def test_cli_reports_missing_input_and_exits_nonzero(spark, tmp_path, capsys):
    assert main(["train", str(tmp_path / "loan.csv"), str(tmp_path / "run")]) == 1
    assert "Input not found" in capsys.readouterr().err


def test_reloaded_mllib_pipeline_matches_credit_model_scores(spark, data_dir, tmp_path):
    raw_df = read_table(spark, data_dir, "raw_loans")
    ml.scorecard_stages().fit(closed_loans(raw_df)).save(str(tmp_path / "model"))
    actual_df = PipelineModel.load(str(tmp_path / "model")).transform(
        open_loans(raw_df)
    )
    expected_df = fit_credit_model(closed_loans(raw_df)).score(open_loans(raw_df))
    columns = ["loan_id", "predicted_proba", "credit_score", "risk_tier"]
    assert_same_rows(
        actual_df.select(columns).collect(), expected_df.select(columns).collect()
    )


def test_stage_parameters_can_be_saved_and_overridden(spark, tiny_dir, tmp_path):
    Pipeline(stages=[ml.WoeEncoder(inputCols=["int_rate"])]).save(
        str(tmp_path / "stages")
    )
    (encoder,) = Pipeline.load(str(tmp_path / "stages")).getStages()
    loans_df = read_table(spark, tiny_dir, "loan_applications")
    assert encoder.fit(loans_df).transform(loans_df).columns == [
        *loans_df.columns,
        "int_rate_woe",
    ]
    with pytest.raises(InsufficientTrainingDataError):
        encoder.fit(loans_df, {encoder.ivFloor: 99.0})
