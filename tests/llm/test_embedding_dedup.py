"""Test embedding deduplication against brute-force pairwise cosine similarity."""

from collections import Counter
from itertools import product

import numpy as np
import pytest

from riskloom.llm import queries
from riskloom.llm.cap_filters import CapFilters, list_decode
from riskloom.llm.embedding_dedup import label_similar_vectors
from riskloom.sources.tables import read_table
from tests.llm import support

VECTORS_SCHEMA = "vec_id long, embedding array<double>"
RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(rng, unit_vectors, cosine):
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal = l2_normalize(
        orthogonal
        - unit_vectors * np.sum(unit_vectors * orthogonal, axis=-1, keepdims=True)
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def expected_components(rows):
    vectors = [np.array(row[1] or [], float) for row in rows]
    valid_indices = [
        n for n, v in enumerate(vectors) if np.isfinite(v).all() and v.any()
    ]
    edges = []
    for dimension in {len(vectors[n]) for n in valid_indices}:
        indices = np.array([n for n in valid_indices if len(vectors[n]) == dimension])
        unit_vectors = l2_normalize(
            np.array([vectors[n] / np.abs(vectors[n]).max() for n in indices])
        )
        edges += indices[
            np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= 0.95, 1))
        ].tolist()
    labels = support.label_components(len(rows), edges)
    degrees = Counter(np.ravel(edges))
    min_ids = {}
    for row, label in zip(rows, labels):
        min_ids[label] = min(min_ids.get(label), row[0], key=support.rank)
    return Counter(
        (
            row[0],
            degrees[n],
            min_ids[label],
            row[0] is not None and row[0] == min_ids[label],
        )
        for n, (row, label) in enumerate(zip(rows, labels))
    )


def test_matches_reference_on_clusters_chains_duplicates_and_edge_cases(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr("riskloom.llm.embedding_dedup.MAX_SKETCHES_TOGETHER", 40)
    rng = np.random.default_rng(0)
    base = l2_normalize(rng.standard_normal((120, 48)))
    chain = [base[1]]
    for _ in range(12):
        chain.append(make_vectors_at_cosine(rng, chain[-1], 0.96))
    cluster = make_vectors_at_cosine(rng, np.tile(base[0], (70, 1)), 0.976)
    above_threshold = make_vectors_at_cosine(rng, base[10:30], 0.950001)
    below_threshold = make_vectors_at_cosine(rng, base[30:50], 0.949999)
    scaled = [base[3] * 1e200, base[3] * 1e-200]
    vectors = np.vstack(
        [base, chain, cluster, above_threshold, below_threshold, [base[2]] * 40, scaled]
    ).tolist()
    vectors += 2 * [
        None,
        [],
        [0.0] * 48,
        [1.0, None],
        [np.nan, 1.0],
        [np.inf, 1.0],
        [5.0],
    ]
    vectors += [[1.0, 2.0], [1.1, 2.0], [1.0, 2.0, 0.0], [-5.0], [7.0]]
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors))
    rows += [rows[5], (rows[6][0], vectors[7]), (None, vectors[8]), (None, [3.0, -9.0])]

    vectors_df = support.with_conflicting_columns(
        spark.createDataFrame(rows, VECTORS_SCHEMA), "kept", "n_links"
    )
    actual = label_similar_vectors(vectors_df, block=16).collect()
    assert support.to_multiset(actual, *RESULT_COLUMNS) == expected_components(rows)
    support.assert_conflicting_columns_preserved(actual)


def test_handles_input_without_valid_vectors(spark):
    assert (
        label_similar_vectors(spark.createDataFrame([], VECTORS_SCHEMA)).collect() == []
    )
    result_df = label_similar_vectors(
        spark.createDataFrame([(4, None)], VECTORS_SCHEMA)
    )
    assert result_df.select(*RESULT_COLUMNS).collect() == [(4, 0, 4, True)]


def test_query_matches_reference_on_sample_data(spark, tiny_dir):
    result_df = queries.embedding_near_duplicates(spark, tiny_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "boolean",
    ]
    rows = read_table(spark, tiny_dir, "embeddings").collect()
    assert support.to_multiset(
        result_df.collect(), *RESULT_COLUMNS
    ) == expected_components(rows)


def test_list_decode_returns_exactly_the_codewords_above_threshold():
    scores = np.random.default_rng(1).standard_normal((20, 3, 6))
    expected = {
        (row, a * 36 + b * 6 + c)
        for row, a, b, c in product(range(20), *[range(6)] * 3)
        if scores[row, 0, a] + scores[row, 1, b] + scores[row, 2, c] >= 3
    }
    assert expected and set(zip(*list_decode(scores, 3))) == expected


@pytest.mark.parametrize(
    ("dimension", "vectors"), [(8, 10**4), (64, 10**5), (256, 10**8)]
)
def test_recall_at_similarity_threshold(dimension, vectors):
    rng = np.random.default_rng(2)
    filters = CapFilters.design(dimension, vectors, cosine=0.95, recall=0.99, seed=0)
    left = l2_normalize(rng.standard_normal((1000, dimension)) ** 3)
    right = make_vectors_at_cosine(rng, left, 0.95)
    left_buckets, right_buckets = (
        set(zip(*filters.passed(unit_vectors))) for unit_vectors in (left, right)
    )
    hamming_distances = np.bitwise_count(
        filters.sketches(left) ^ filters.sketches(right)
    ).sum(axis=1)
    assert (
        len(
            {
                row
                for row, _ in left_buckets & right_buckets
                if hamming_distances[row] <= filters.near_bits
            }
        )
        >= 980
    )
