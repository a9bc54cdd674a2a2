"""Test that every query with reference SQL matches the result of that SQL in DuckDB."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from riskloom.errors import InsufficientTrainingDataError
from riskloom.queries.catalog import QUERIES, portable_sql
from tests.support import assert_matches_sql, explain_plan

QUERIES_WITH_SQL = [name for name in QUERIES if portable_sql(name)]
DATA_DIR_FIXTURES = ("data_dir", "awkward_dir", "no_defaults_dir", "empty_dir")

# Cartesian or nested loop joins, row-wise Python UDFs, and aggregates that buffer a whole group.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"Cartesian|NestedLoop|BatchEvalPython|collect_|percentile\(|mode\("
)

# On empty input these queries still list their columns or features; their SQL returns no rows.
EMPTY_INPUT_ROW_COUNTS = {
    "coerce_numeric_text": 6,
    "correlation_matrix": 144,
    "target_correlation": 24,
    "bin_trend_comparison": 72,
    "woe_correlation": 64,
}

QUERIES_REQUIRING_BOTH_CLASSES = (
    "train_score_evaluate",
    "woe_encode_and_select",
    "build_scorecard",
    "holdout_evaluation",
    "origination_scorecard",
)

CASES = [
    (dir_fixture, name)
    for dir_fixture in DATA_DIR_FIXTURES
    for name in QUERIES_WITH_SQL
    if dir_fixture != "empty_dir" or name not in EMPTY_INPUT_ROW_COUNTS
]


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Yield a future per selected case. Cases run concurrently because none saturates the cores."""

    def check_query(data_dir, name):
        result = QUERIES[name](spark, data_dir)
        assert not UNSCALABLE_PLAN_PATTERN.findall(explain_plan(result))
        assert_matches_sql(result, data_dir, name)

    selected_cases = [
        (item.callspec.params["folder"], item.callspec.params["name"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (dir_fixture, name): pool.submit(
            check_query, request.getfixturevalue(dir_fixture), name
        )
        for dir_fixture, name in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "rows"), EMPTY_INPUT_ROW_COUNTS.items())
def test_per_column_queries_return_null_metrics_on_empty_input(
    spark, empty_dir, name, rows
):
    result = QUERIES[name](spark, empty_dir).collect()
    assert [row[-1] for row in result] == [None] * rows


@pytest.mark.parametrize("name", QUERIES_REQUIRING_BOTH_CLASSES)
def test_fitting_raises_without_defaults(spark, no_defaults_dir, name):
    with pytest.raises(InsufficientTrainingDataError):
        QUERIES[name](spark, no_defaults_dir)
