"""Scalability tests for the corpus operators: shuffles, data skew and task serialization."""

import random
import re
import subprocess
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import lit

from riskloom.llm import (
    decontamination,
    embedding_dedup,
    html_extraction,
    near_dedup,
    queries,
    repeats,
    substring_dedup,
    suffix_dedup,
    token_counts,
)
from tests.llm.support import make_documents_df, random_text
from tests.support import explain_plan, collect_sorted_rows


def final_plan(df):
    df.collect()
    return explain_plan(df).partition("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    "query",
    [
        queries.page_texts,
        queries.benchmark_contamination,
        queries.document_token_counts,
        queries.toxicity_scores,
    ],
)
def test_row_wise_operators_run_in_single_pass_without_shuffle(spark, tiny_dir, query):
    plan = explain_plan(query(spark, tiny_dir))
    assert re.findall("Exchange|Join|EvalPython", plan) == ["EvalPython"]


@pytest.mark.parametrize(
    "query", [queries.repeated_word_removal, queries.repeated_byte_removal]
)
def test_reuses_text_exchange_and_survives_shuffle_output_loss(
    spark, tiny_dir, as_on_a_cluster, query
):
    result_df = query(spark, tiny_dir)
    assert "ReusedExchange" in final_plan(result_df)
    expected = collect_sorted_rows(result_df)
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert collect_sorted_rows(result_df) == expected


@pytest.mark.parametrize("query", [queries.source_mixture, queries.document_shards])
def test_unused_text_column_is_pruned_before_shuffle(
    spark, tiny_dir, as_on_a_cluster, query
):
    plan = explain_plan(query(spark, tiny_dir), "formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput.*", plan)
    assert exchange_inputs and not any(
        "text#" in columns for columns in exchange_inputs
    )


def test_passage_in_every_document_is_shuffled_once_per_task(spark):
    passage = random_text(random.Random(0), 13)
    docs_df = make_documents_df(
        spark, [(n, passage) for n in range(3000)], partitions=3
    )
    texts_df = (
        repeats.Corpus.measure(docs_df, "doc_id", "text")
        .texts()
        .withColumn("marks", lit([0]))
    )
    cover = substring_dedup.Cover.of(13, 7)
    extend_anchors = substring_dedup._extend_anchors
    split_duplicates = substring_dedup._split_duplicate_windows
    unpack = repeats.unpack
    dtype = substring_dedup._WINDOW_DTYPE
    shuffled_df = repeats.shuffle_and_mark(
        texts_df,
        buckets=8,
        extract=lambda batch: extend_anchors(cover, batch),
        settle=lambda records: (records[:0], split_duplicates(records)[1]),
        resolve=lambda payloads: unpack(payloads, dtype),
    )
    assert shuffled_df.count() == 3


def test_duplicate_rows_are_dropped_before_single_shuffle(
    spark, as_on_a_cluster, tmp_path
):
    make_documents_df(spark, [(1, "one row again and again")] * 900).write.parquet(
        str(tmp_path / "docs")
    )
    deduplicated_df = near_dedup.drop_near_duplicates(
        spark.read.parquet(str(tmp_path / "docs"))
    )
    operators = re.findall(
        "Exchange|WindowGroupLimit|FileScan", final_plan(deduplicated_df)
    )
    assert operators[:4] == [
        "WindowGroupLimit",
        "Exchange",
        "WindowGroupLimit",
        "FileScan",
    ]
    assert len(deduplicated_df.collect()) == 1


def test_tiles_are_bounded_and_skip_pairs_within_largest_group(spark):
    bucket_expr = (
        "named_struct('load', 9100, 'bucket', 7, 'major', 0, 'major_load', 9000)"
    )
    nodes_df = spark.range(9100).selectExpr(
        "id AS node",
        "IF(id < 9000, 0, id) AS group",
        f"array({bucket_expr}) AS buckets",
    )
    tiles_df = near_dedup._exhaustive_tiles(
        nodes_df, near_dedup.NearDuplicateConfig(block=100)
    )
    sizes = [row["count"] for row in tiles_df.groupBy("low", "high").count().collect()]
    assert len(sizes) == 1 + 90 and max(sizes) < 250


def test_task_code_unpickles_without_package_installed(tmp_path):
    tasks = [
        decontamination.BenchmarkIndex,
        embedding_dedup._verify_tile,
        html_extraction.main_text,
        near_dedup._link_tile,
        substring_dedup._extend_anchors,
        suffix_dedup.SuffixSort,
        token_counts.TokenCounter,
    ]
    script = "import pickle, sys; sys.modules['riskloom'] = None; pickle.load(sys.stdin.buffer)"
    command = [sys.executable, "-c", script]
    subprocess.run(command, input=cloudpickle.dumps(tasks), cwd=tmp_path, check=True)
