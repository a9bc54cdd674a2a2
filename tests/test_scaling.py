"""Test the query plan properties that jobs need to scale to very large tables."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, expr, lit, spark_partition_id, xxhash64

from riskloom.operators import (
    conforming,
    frames,
    monitoring,
    profiling,
    quantiles,
    validation,
)
from riskloom.operators.bins import FeatureBins
from riskloom.operators.bucketing import MAX_COMPARISONS
from riskloom.operators.cleaning import closed_loans
from riskloom.operators.prebinning import quantile_prebins
from riskloom.operators.woe import category_woe, encode
from riskloom.queries.catalog import QUERIES
from riskloom.streaming import sink
from tests.support import assert_matches_sql, explain_plan, collect_sorted_rows

NUM_ROWS = 6000
HOT_KEY_PREDICATE = "id % 3 = 0"


@pytest.fixture
def whole_plans(monkeypatch):
    """Disable checkpointing so the source scan stays visible in a ranked report's plan."""
    monkeypatch.setattr(frames, "cut_lineage", lambda df: df)


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("risk_tier_summary", "loan_amnt bad_loan credit_score"),
        ("default_by_purpose", "bad_loan purpose"),
        ("status_value_counts", "loan_status"),
        ("score_by_employment", "loan_id credit_score predicted_proba emp_length"),
        ("default_rate_by_bureau_band", "loan_status fico_range_low fico_range_high"),
    ],
)
def test_scans_prune_unused_columns(spark, tiny_dir, whole_plans, name, columns):
    schemas = re.findall(
        r"ReadSchema: (.*)", explain_plan(QUERIES[name](spark, tiny_dir), "formatted")
    )
    assert set(re.findall(r"(\w+):", " ".join(schemas))) == set(columns.split())


def test_status_filter_is_pushed_down(spark, tiny_dir, whole_plans):
    plan = explain_plan(
        QUERIES["default_rate_by_category"](spark, tiny_dir), "formatted"
    )
    assert "PushedFilters: [In(loan_status" in plan


@pytest.mark.parametrize(
    "name",
    ["score_with_saved_model", "decline_reasons", "stratified_split", "scored_sample"],
)
def test_loan_level_queries_avoid_shuffles_and_joins(spark, tiny_dir, name):
    assert not re.search("Exchange|Join", explain_plan(QUERIES[name](spark, tiny_dir)))


@pytest.mark.parametrize(
    "report",
    [
        lambda loans: profiling.value_counts(loans, "title"),
        lambda loans: profiling.default_rate_by_category(loans, ["title"]),
        lambda loans: category_woe(loans, ["title"]),
    ],
    ids=["counts", "default rates", "evidence"],
)
def test_high_cardinality_reports_are_distributed_across_partitions(
    spark, configure, report
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    loans = spark.range(NUM_ROWS).selectExpr(
        "string(id) AS title", f"int({HOT_KEY_PREDICATE}) AS bad_loan"
    )
    rows = report(loans).withColumn("task", spark_partition_id()).collect()
    partition_sizes = Counter(row.task for row in rows)
    assert (
        sum(partition_sizes.values()) == NUM_ROWS
        and max(partition_sizes.values()) < NUM_ROWS / 4
    )


def test_scoring_avoids_bucketizer_udf(spark, tiny_dir):
    assert "bucketizer" not in explain_plan(
        QUERIES["score_with_saved_model"](spark, tiny_dir)
    )


def test_codegen_method_size_is_bounded_for_any_bin_count(spark):
    def get_max_method_size(num_bins):
        values = tuple(map(float, range(num_bins)))
        encoded = encode(spark.range(9), [FeatureBins("id", values[1:], values)])
        return int(
            re.search(r"maxMethodCodeSize:(\d+)", explain_plan(encoded, "codegen"))[1]
        )

    assert get_max_method_size(MAX_COMPARISONS) < 8000
    assert get_max_method_size(MAX_COMPARISONS + 1) == get_max_method_size(300)


def test_scan_count_does_not_grow_with_feature_count(spark, monkeypatch):
    scans, count_cells = [], quantiles._count_cells
    monkeypatch.setattr(
        quantiles,
        "_count_cells",
        lambda *args: scans.append(args) or count_cells(*args),
    )
    features = {f"x{i}": xxhash64("id", lit(i)) for i in range(30)}
    loans = spark.range(NUM_ROWS).withColumns({**features, "bad_loan": col("id") % 2})
    assert [
        len(prebins.cuts) for prebins in quantile_prebins(loans, list(features))
    ] == [19] * 30
    assert len(scans) == 2


def test_segment_metrics_shuffle_each_loan_once(spark, as_on_a_cluster):
    num_loans = 100_000
    dimensions = {f"of_{n}": col("id") % n for n in (2, 5, 7, 11)}
    loans = spark.range(num_loans, numPartitions=4).withColumns(
        {
            **dimensions,
            "predicted_proba": col("id") / num_loans,
            "bad_loan": expr(f"int({HOT_KEY_PREDICATE})"),
        }
    )
    metrics = validation.metrics_by_segment(loans, list(dimensions))
    assert len(metrics.collect()) == 25
    plan = explain_plan(metrics, "formatted")
    shuffled_rows = sum(
        map(float, re.findall(r"ShuffleQueryStage.*rowCount=([\d.E+]+)", plan))
    )
    assert 0 < shuffled_rows < 1.1 * num_loans and "Broadcast" not in plan


@pytest.mark.parametrize(
    "name", ["roc_curve", "state_risk_profile", "metrics_by_segment"]
)
def test_results_survive_loss_of_shuffle_output_and_cached_blocks(
    spark, awkward_dir, as_on_a_cluster, name
):
    result = QUERIES[name](spark, awkward_dir)
    result.collect()
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().removeRdd(rdd_id)
    assert_matches_sql(result, awkward_dir, name)


@pytest.fixture
def splits_hot_keys(configure, as_on_a_cluster, monkeypatch):
    """Lower the size thresholds and return a check for whether AQE split a skewed join partition."""
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 0)
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    return lambda result: result.collect() and "skew=true" in explain_plan(result)


def test_validate_loans_splits_skewed_join_partition(spark, splits_hot_keys):
    raw_loans = spark.range(NUM_ROWS, numPartitions=4).selectExpr(
        f"IF({HOT_KEY_PREDICATE}, 0, id) AS loan_id",
        "'Fully Paid' AS loan_status",
        "id / 7 AS dti",
    )
    assert splits_hot_keys(conforming.validate_loans(closed_loans(raw_loans)).rejected)


def test_validate_predictions_splits_skewed_join_partition(
    spark, splits_hot_keys, monkeypatch
):
    monkeypatch.setattr(conforming, "cut_lineage", lambda df: df)
    predictions = spark.range(NUM_ROWS, numPartitions=4).selectExpr(
        f"IF({HOT_KEY_PREDICATE}, 0, id) AS loan_id",
        f"id / {NUM_ROWS} AS predicted_proba",
    )
    loans = spark.range(NUM_ROWS).toDF("loan_id")
    assert splits_hot_keys(conforming.validate_predictions(predictions, loans).accepted)


def test_batch_keys_are_broadcast_only_within_limit(
    spark, as_on_a_cluster, monkeypatch, tmp_path
):
    keyed_table = sink.KeyedTable(str(tmp_path), ["id"])
    keyed_table.upsert(spark.range(100), 0)
    for limit, expect_broadcast in ((6, True), (5, False)):
        monkeypatch.setattr(sink, "MAX_BROADCAST_KEYS", limit)
        matched_df = keyed_table.touched_by(
            spark.range(6).selectExpr("id % 2 AS id"), 1
        )
        assert ("Broadcast" in explain_plan(matched_df)) == expect_broadcast
        assert collect_sorted_rows(matched_df) == [(0,), (1,)]


def get_operators_before_key_filter(df):
    """Return the plan text between each Parquet scan and the broadcast semi join above it."""
    plan_fragments = explain_plan(df).split("FileScan parquet")[:-1]
    assert plan_fragments and all(
        "LeftSemi, BuildRight" in fragment for fragment in plan_fragments
    )
    return "".join(
        fragment.rpartition("LeftSemi, BuildRight")[2] for fragment in plan_fragments
    )


def test_keyed_table_layers_are_filtered_before_shuffle(
    spark, as_on_a_cluster, tmp_path
):
    keyed_table = sink.KeyedTable(str(tmp_path), ["id"], rewrite_share=100)
    for batch_id, num_rows in enumerate((100, 3, 2)):
        keyed_table.upsert(
            spark.range(num_rows).withColumn("batch", lit(batch_id)), batch_id
        )
    matched_df = keyed_table.touched_by(spark.range(1, 4), 3)
    assert "Exchange" not in get_operators_before_key_filter(matched_df)
    assert collect_sorted_rows(matched_df) == [(1, 2), (2, 1), (3, 0)]


def test_monitor_does_not_shuffle_loan_table(
    spark, as_on_a_cluster, tiny_dir, monkeypatch
):
    plan_fragments = []
    outcome_counts = monitoring.outcome_counts

    def spy_outcome_counts(scores, loans, earlier):
        plan_fragments.append(
            get_operators_before_key_filter(outcome_counts(scores, loans, None))
        )
        return outcome_counts(scores, loans, earlier)

    monkeypatch.setattr(monitoring, "outcome_counts", spy_outcome_counts)
    QUERIES["stream_model_monitor"](spark, tiny_dir)
    assert len(plan_fragments) == 1 and "Exchange" not in plan_fragments[0]
