"""Tests for best-fit-decreasing bin packing against a naive reference, and for shard assignment."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from riskloom.llm import queries
from riskloom.llm.bin_packing import best_fit_decreasing, min_bin_capacity
from riskloom.llm.sharding import assign_shards, write_shards
from riskloom.sources.tables import read_table
from tests.llm import support
from tests.llm.support import make_documents_df, make_edge_case_texts, random_text


def make_corpus(n_docs):
    rng = random.Random(0)
    return [(n, random_text(rng, rng.randrange(1, 40))) for n in range(n_docs)]


def validate_and_measure_shards(rows, group_col="text"):
    """Assert slots are contiguous and no group spans shards; return sorted shard sizes in bytes."""
    slots_by_shard = defaultdict(list)
    shards_by_group = defaultdict(set)
    shard_sizes = Counter()
    for row in rows:
        assert row.size == len((row.text or "").encode()) + 8
        slots_by_shard[row.shard].append(row.slot)
        shards_by_group[row[group_col] or ""].add(row.shard)
        shard_sizes[row.shard] += row.size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_group.values())
    assert sorted(shard_sizes) == list(range(len(shard_sizes)))
    return sorted(shard_sizes.values())


@given(st.lists(st.integers(1, 60), max_size=80), st.integers(1, 50))
def test_best_fit_decreasing_matches_reference(sizes, capacity):
    free_space, expected = [], {}
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        if all(free < sizes[item] for free in free_space):
            free_space.append(capacity)
            expected[item] = len(free_space) - 1
        else:
            expected[item] = min(
                (free, n) for n, free in enumerate(free_space) if free >= sizes[item]
            )[1]
        free_space[expected[item]] -= sizes[item]
    assert (
        dict(enumerate(best_fit_decreasing(np.array(sizes, int), capacity))) == expected
    )


def test_oversized_items_do_not_increase_capacity():
    assert min_bin_capacity(np.array([100, 4, 3, 3]), 3) == 5


def test_sharding_is_deterministic_and_balanced_apart_from_hot_group(spark):
    rows = make_corpus(8000) + [
        (n, "one text in a third of the rows " * 5) for n in range(8000, 12_000)
    ]
    input_dfs = (
        make_documents_df(spark, rows, n_partitions) for n_partitions in (2, 5)
    )
    first, second = (
        assign_shards(df, 6, lane_groups=2000).collect() for df in input_dfs
    )
    *other_sizes, hot_shard_size = validate_and_measure_shards(first)
    assert hot_shard_size == 4000 * 168 and len(other_sizes) == 5
    assert other_sizes[-1] <= 1.02 * other_sizes[0]
    assert sorted(first) == sorted(second)


def test_fixed_capacity_uses_near_minimal_shard_count(spark):
    sharded_df = assign_shards(
        make_documents_df(spark, make_corpus(3000)), capacity=5000, lane_groups=1000
    )
    shard_sizes = validate_and_measure_shards(sharded_df.collect())
    assert shard_sizes[-1] <= 5000 and len(shard_sizes) <= sum(shard_sizes) // 5000 + 2


def test_handles_edge_case_rows(spark, as_on_a_cluster):
    docs_df = support.with_conflicting_columns(
        make_documents_df(spark, make_edge_case_texts()), "size", "slot", "shard"
    )
    actual = assign_shards(docs_df, 4).collect()
    assert len(validate_and_measure_shards(actual)) == 4
    assert support.to_multiset(actual, "doc_id", "text") == Counter(
        make_edge_case_texts()
    )
    support.assert_conflicting_columns_preserved(actual)
    assert assign_shards(docs_df.limit(0), 4).collect() == []
    with pytest.raises(ValueError, match="either"):
        assign_shards(docs_df, 4, capacity=100)


def test_writes_shards_in_slot_order_with_custom_group_column(spark, tmp_path):
    rows = [(n, text, "en", f"site{n % 11}") for n, text in make_corpus(300)]
    sharded_df = assign_shards(make_documents_df(spark, rows), 3, group_col="source")
    write_shards(sharded_df, str(tmp_path / "out"))
    files = list((tmp_path / "out").glob("shard=*/*.parquet"))
    slots_per_file = [pq.read_table(file)["slot"].to_pylist() for file in files]
    assert len(files) == 3 and all(slots == sorted(slots) for slots in slots_per_file)
    written_rows = spark.read.parquet(str(tmp_path / "out")).collect()
    assert len(written_rows) == 300 and validate_and_measure_shards(
        written_rows, "source"
    )


def test_slot_assignment_is_distributed_for_hot_source_with_null_ids(
    spark, as_on_a_cluster
):
    rows = [(None, text, "en", "hot") for _, text in make_corpus(800)]
    sharded_df = assign_shards(make_documents_df(spark, rows), 2, group_col="source")
    actual = sharded_df.withColumn("task", spark_partition_id()).collect()
    assert (
        len(actual) == 800 and len(validate_and_measure_shards(actual, "source")) == 1
    )
    assert max(support.to_multiset(actual, "task").values()) < 200


def test_slot_assignment_is_distributed_for_heavily_duplicated_row(spark):
    docs_df = make_documents_df(spark, make_corpus(200) + [(None, None)] * 4000)
    sharded_df = assign_shards(docs_df, 3, cell_rows=70)
    actual = sharded_df.withColumn("task", spark_partition_id()).collect()
    assert len(actual) == 4200 and len(validate_and_measure_shards(actual)) == 3
    assert max(support.to_multiset(actual, "task").values()) < 1200


def test_skew_handling_does_not_change_slots(spark, as_on_a_cluster):
    rows = make_edge_case_texts() + [
        (7, "one id and text", f"l{n % 9}", None) for n in range(50)
    ]
    docs_df = support.with_conflicting_columns(
        make_documents_df(spark, rows), "slot", "row", "order", "count", "_id"
    )
    baseline_df, skew_handled_df = (
        assign_shards(docs_df, 4, cell_rows=limit) for limit in (1000, 1)
    )
    assert skew_handled_df.dtypes == baseline_df.dtypes
    assert Counter(skew_handled_df.collect()) == Counter(baseline_df.collect())


def test_slots_are_deterministic_for_rows_differing_only_in_null_position(spark):
    rows = [(1, "one text", None, "en"), (1, "one text", "en", None)]
    input_dfs = (
        spark.createDataFrame(data, support.DOCUMENTS_SCHEMA)
        for data in (rows, rows[::-1])
    )
    first, second = (
        support.to_multiset(assign_shards(df, 1).collect(), "lang", "slot")
        for df in input_dfs
    )
    assert first == second


def test_query_on_sample_data(spark, data_dir):
    docs_df = read_table(spark, data_dir, "documents")
    actual = queries.document_shards(spark, data_dir).join(docs_df, "doc_id").collect()
    shard_sizes = validate_and_measure_shards(actual)
    assert (
        len(actual) == docs_df.count()
        and len(shard_sizes) == 24
        and shard_sizes[-1] <= 1.01 * shard_sizes[0]
    )
    assert all(row.text_crc32 == zlib.crc32(row.text.encode()) for row in actual)
    assert {(row.law, row.grown_shard) for row in actual} == {("bytes", None)}
