"""Tests for source mixing: target sizes, exponentially tilted sampling rates and copy counts."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from riskloom.llm import queries
from riskloom.llm.mixing import capped_targets, plan_mixture, repeat_documents
from tests.llm import support
from tests.llm.support import make_documents_df, make_edge_case_texts


def make_corpus():
    rng = random.Random(0)
    sources = ["hot"] * 9000 + ["B"] * 1200 + ["é"] * 20 + [None] * 1500
    return [
        (n, "w " * rng.randrange(60), "en", source) for n, source in enumerate(sources)
    ]


def test_capped_targets_redistributes_excess():
    targets = capped_targets(
        np.array([6.0, 30, 900, 900]), np.array([3.0, 2, 1, 1]), 100
    )
    assert targets.tolist() == [6, 30, 32, 32]
    assert capped_targets(np.array([3.0, 9]), np.array([1.0, 0]), 4).tolist() == [3, 0]


def test_rates_are_exponentially_tilted_and_copies_meet_targets(spark):
    plan_pdf = plan_mixture(
        make_documents_df(spark, make_corpus()), queries.rotating_weights
    ).toPandas()
    by_source = dict(list(plan_pdf.fillna({"source": "none"}).groupby("source")))
    targets = {source: rows.target.iloc[0] for source, rows in by_source.items()}
    assert sum(targets.values()) == pytest.approx(plan_pdf["size"].sum())
    assert targets["é"] == 3 * by_source["é"]["size"].sum()
    assert targets["hot"] == pytest.approx(2 * targets["B"]) == 2 * targets["none"]

    for source, rows in by_source.items():
        assert (rows.source_size == rows["size"].sum()).all()
        assert (rows.rate * rows["size"]).sum() == pytest.approx(
            targets[source], rel=1e-6
        )
        assert rows.taken.sum() == pytest.approx(targets[source], abs=5)
        tilted = rows[(rows["size"] > 0) & (rows.rate < 3)]
        assert (np.log(tilted.rate) / tilted["size"]).round(9).nunique() <= 1
    assert (
        (plan_pdf.copies - plan_pdf.rate).abs() < 1
    ).all() and plan_pdf.copies.max() == 3
    assert (plan_pdf.taken == plan_pdf.copies * plan_pdf["size"]).all()


def test_plan_is_independent_of_partitioning(spark):
    plan_dfs = (
        plan_mixture(
            make_documents_df(spark, make_corpus(), n), queries.rotating_weights
        )
        for n in (1, 7)
    )
    first, second = (sorted(df.select("doc_id", "copies").collect()) for df in plan_dfs)
    assert first == second


def test_custom_size_and_explicit_weights_with_keep_lengths(spark):
    docs_df = make_documents_df(spark, make_corpus()).withColumn(
        "tokens", col("doc_id") % 9 + 1
    )
    plan_df = plan_mixture(
        docs_df, {"hot": 4, None: 1}, 0.5, size=col("tokens"), keep_lengths=True
    )
    source_stats = (
        plan_df.groupBy("source").agg(count_distinct("rate"), F.sum("taken")).collect()
    )
    total_tokens = docs_df.agg(F.sum("tokens")).first()[0]
    expected = {"hot": 0.4 * total_tokens, None: 0.1 * total_tokens, "B": 0, "é": 0}
    assert {source: n_tokens for source, _, n_tokens in source_stats} == pytest.approx(
        expected, abs=3
    )
    assert {n_rates for _, n_rates, _ in source_stats} == {1}


def test_handles_edge_case_rows(spark, as_on_a_cluster):
    rows = [
        (i, text, None, [None, "a", ""][(i or 0) % 3])
        for i, text in make_edge_case_texts()
    ]
    docs_df = support.with_conflicting_columns(
        make_documents_df(spark, rows), "size", "copies"
    )
    plan_df = plan_mixture(docs_df, queries.rotating_weights)
    actual = plan_df.collect()
    expected_sizes = Counter(
        (i, len((text or "").encode().split())) for i, text, *_ in rows
    )
    assert support.to_multiset(actual, "doc_id", "size") == expected_sizes
    assert {row.copies for row in actual if not row.size} == {1}
    assert repeat_documents(plan_df).count() == sum(row.copies for row in actual)
    support.assert_conflicting_columns_preserved(actual)
    assert plan_mixture(docs_df.limit(0), queries.rotating_weights).collect() == []


def test_query_on_sample_data(spark, data_dir):
    plan_pdf = queries.source_mixture(spark, data_dir).toPandas()
    assert plan_pdf.doc_id.is_unique and (plan_pdf.taken <= 3 * plan_pdf["size"]).all()
    for (_, target), rows in plan_pdf.groupby(["source_size", "target"]):
        assert rows.taken.sum() == pytest.approx(target, rel=0.01)


def test_distinguishes_null_id_from_null_source(spark):
    rows = [(None, "one same text", "en", "7"), (7, "one same text", "en", None)]
    actual = plan_mixture(make_documents_df(spark, rows), {"7": 1, None: 0}).collect()
    assert support.to_multiset(actual, "doc_id", "source", "copies") == {
        (None, "7", 2): 1,
        (7, None, 0): 1,
    }
