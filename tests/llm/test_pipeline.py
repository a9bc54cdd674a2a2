"""End-to-end tests of the five-stage pipeline on a synthetic corpus with a case for each stage."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm import support
from tests.llm.support import (
    make_documents_df,
    replace_random_words,
    make_edge_case_texts,
    random_text,
)

EXTRA_COLUMNS = ("score", "rejected", "items", "n_words", "copies", "target")


def write_data_folder(spark, base_dir, docs_df, labels, benchmark_items):
    docs_df.write.parquet(f"{base_dir}/documents.parquet")
    for name, rows, schema in [
        ("labels", labels, "doc_id long, toxic int"),
        ("benchmark", benchmark_items, "item_id long, text string"),
    ]:
        spark.createDataFrame(rows, schema).write.parquet(f"{base_dir}/{name}.parquet")
    return str(base_dir)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Run the pipeline and return the input rows followed by each stage's saved output rows."""
    rng = random.Random(0)
    base_dir = tmp_path_factory.mktemp("corpus")
    benchmark_text = random_text(random.Random(9), 25)
    texts = {n: random_text(rng, 80, 400) for n in range(1000, 1400)}
    texts |= {n: f"{texts[n]} grobnak" for n in range(1000, 1400, 5)}
    texts |= {2000: texts[1001], 2001: replace_random_words(rng, texts[1002], 1)}
    texts[2002] = f"{random_text(rng, 50)} {benchmark_text}"
    rows = [
        (n, text, "en", f"s{n % 3}") for n, text in texts.items()
    ] + make_edge_case_texts()[:-1]
    docs_df = support.with_conflicting_columns(
        make_documents_df(spark, rows), *EXTRA_COLUMNS
    )
    labels = [(n, int(n % 5 == 0)) for n in range(1000, 1300)]
    input_dir = write_data_folder(
        spark, base_dir, docs_df, labels, [(1, benchmark_text)]
    )
    corpus_pipeline.run(spark, input_dir, f"{base_dir}/out")
    stage_dfs = (
        spark.read.parquet(f"{base_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    )
    return [df.collect() for df in (docs_df, *stage_dfs)]


def dropped_doc_ids(before, after):
    return Counter(row.doc_id for row in before) - Counter(row.doc_id for row in after)


def test_each_filter_drops_only_expected_documents(stages):
    assert dropped_doc_ids(*stages[0:2]) == Counter(range(1000, 1400, 5))
    assert dropped_doc_ids(*stages[1:3]) == Counter(
        [2000, 2001, 41, 42, 51, 55, 60, None, None]
    )
    assert dropped_doc_ids(*stages[2:4]) == Counter([2002])


def test_mixture_matches_source_weights(stages):
    word_counts = Counter()
    for row in stages[4]:
        word_counts[row.source] += len((row.text or "").split())
    unit_share = sum(len((row.text or "").split()) for row in stages[3]) / 7
    expected = {
        "s0": unit_share,
        "s1": 2 * unit_share,
        "s2": 3 * unit_share,
        None: unit_share,
    }
    assert word_counts == pytest.approx(expected, rel=0.02)


def test_preserves_columns_and_assigns_unique_shard_slots(stages):
    for rows in stages[1:-1]:
        assert rows[0].__fields__ == stages[0][0].__fields__
    assert all(
        row[name] == name
        for row in stages[-1]
        for name in (*EXTRA_COLUMNS, *support.CONFLICTING_COLUMNS)
    )
    assert len({(row.shard, row.slot) for row in stages[-1]}) == len(stages[-2])
    assert {row.shard for row in stages[-1]} == set(range(24))


def test_handles_empty_tables(spark, tmp_path):
    input_dir = write_data_folder(spark, tmp_path, make_documents_df(spark, []), [], [])
    assert corpus_pipeline.run(spark, input_dir).collect() == []
