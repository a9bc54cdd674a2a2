"""Tests for near-duplicate grouping against a brute-force probability Jaccard reference."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm import queries
from riskloom.llm.groups import connected_components
from riskloom.llm.near_dedup import (
    NearDuplicateConfig,
    drop_near_duplicates,
    label_near_duplicates,
)
from riskloom.llm.probminhash import Shingles
from riskloom.sources.tables import read_table
from tests.llm import support
from tests.llm.support import (
    to_multiset,
    make_documents_df,
    replace_random_words,
    make_edge_case_texts,
    random_text,
)


def shingle_counts(text):
    words = (text or "").encode().lower().split()
    return Counter(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    )


def probability_jaccard(x, y):
    weights = Counter((x[j], y[j]) for j in x.keys() & y.keys())
    only_x = x.total() - sum(a * n for (a, _), n in weights.items())
    only_y = y.total() - sum(b * n for (_, b), n in weights.items())
    return sum(
        n
        / (
            only_x / a
            + only_y / b
            + sum(m * max(c / a, d / b) for (c, d), m in weights.items())
        )
        for (a, b), n in weights.items()
    )


def expected_groups(rows):
    """Return a multiset of `(doc_id, minimum ID in the group, group size)`, one entry per row."""
    texts = [row[1] or "" for row in rows]
    shingles = list(map(shingle_counts, texts))
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if texts[a] == texts[b]
        or probability_jaccard(shingles[a], shingles[b]) >= 0.8 - 1e-9
    ]
    labels = support.label_components(len(rows), edges)
    member_ids = [
        [row[0] for row, other in zip(rows, labels) if other == label]
        for label in labels
    ]
    return Counter(
        (row[0], min(ids, key=support.rank), len(ids))
        for row, ids in zip(rows, member_ids)
    )


def actual_groups(rows):
    return to_multiset(rows, "doc_id", "group_id", "group_size")


def test_handles_edge_case_rows(spark, as_on_a_cluster):
    docs_df = support.with_conflicting_columns(
        make_documents_df(spark, make_edge_case_texts()), "kept"
    )
    rows = label_near_duplicates(docs_df).collect()
    assert actual_groups(rows) == expected_groups(make_edge_case_texts())
    support.assert_conflicting_columns_preserved(rows)

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = Counter({(row.doc_id, row.text) for row in rows if row.kept})
    assert to_multiset(deduplicated_df.collect(), "doc_id", "text") == expected
    assert {row.doc_id for row in rows if not row.kept} == {41, 42, 51, 55, None}


@pytest.mark.parametrize("block", [3, 16])
def test_large_groups_chains_and_near_misses_with_small_block_size(spark, block):
    rng = random.Random(2)
    base = random_text(rng, 200)
    template = random_text(rng, 90)
    chain = [random_text(rng, 100)]
    for _ in range(25):
        chain.append(replace_random_words(rng, chain[-1], 2))
    texts = [
        replace_random_words(rng, base, rng.randrange(6)) for _ in range(90)
    ] + chain
    texts += [f"{template} {random_text(rng, rng.randrange(8, 25))}" for _ in range(60)]
    rows = list(zip(rng.sample(range(10_000), len(texts)), texts))
    labelled_df = label_near_duplicates(
        make_documents_df(spark, rows), NearDuplicateConfig(block=block)
    )
    assert actual_groups(labelled_df.collect()) == expected_groups(rows)


def test_handles_empty_table(spark):
    assert label_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_query_on_sample_data(spark, tiny_dir):
    expected = expected_groups(read_table(spark, tiny_dir, "documents").collect())
    actual = queries.near_duplicate_groups(spark, tiny_dir).collect()
    assert sorted(actual) == sorted(
        (doc_id, group_id, doc_id == group_id) for doc_id, group_id, _ in expected
    )


@pytest.mark.parametrize("repeats", [(1, 1), (1, 6), (9, 2)])
def test_signatures_estimate_weighted_similarity(repeats):
    rng = random.Random(3)
    line = random_text(rng, 12)
    body = random_text(rng, 40)
    texts = [f"{body} {f'{line} ' * count}{random_text(rng, 6)}" for count in repeats]
    exact_similarity = probability_jaccard(*map(shingle_counts, texts))
    shingles = Shingles.of(pa.array(texts), 5)
    first, second = shingles.signatures(8192)
    assert np.mean(first == second) == pytest.approx(exact_similarity, abs=0.02)
    assert shingles.similarity(0, 1) == pytest.approx(exact_similarity)
    assert shingles.similarity_bounds(0, np.array([1]))[0] >= exact_similarity - 1e-12


def test_signatures_are_independent_of_batching():
    texts = [text for _, text in make_edge_case_texts()]
    batched = Shingles.of(pa.array(texts), 5).signatures(64)
    unbatched = [
        Shingles.of(pa.array([text], pa.string()), 5).signatures(64)[0]
        for text in texts
    ]
    assert np.array_equal(batched, unbatched)


def test_connected_components_of_path_star_and_self_loop(spark):
    rng = random.Random(4)
    path = rng.sample(range(150), 150)
    edges = [
        *zip(path, path[1:]),
        *((299, n) for n in range(200, 299)),
        (180, 180),
        (299, 200),
    ]
    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    expected = enumerate(support.label_components(300, edges))
    assert sorted(components_df.collect()) == [
        (node, root) for node, root in expected if node != root
    ]
