"""Test benchmark contamination detection against an exhaustive n-gram index."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from riskloom.llm import queries
from riskloom.llm.decontamination import find_contamination, winnow
from riskloom.llm.text import ALPHANUMERIC_WORDS, Words
from riskloom.sources.tables import read_table
from tests.llm import support
from tests.llm.support import make_documents_df, make_edge_case_texts, random_text

ITEMS_SCHEMA = "item_id long, text string"


def tokenize(text):
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def expected_contamination(rows, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index[words[start : start + 10]].add(item_id)
    for doc_id, text, *_ in rows:
        words = tokenize(text)
        hit_positions = set()
        item_ids = set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if matched_ids := ngram_index.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    item_ids |= matched_ids - {None}
        yield doc_id, len(words), len(hit_positions), tuple(
            sorted(map(str, item_ids))
        ), bool(hit_positions)


def actual_contamination(rows):
    return Counter(
        (r.doc_id, r.n_words, r.n_hit, tuple(r["items"]), r.contaminated) for r in rows
    )


@pytest.mark.parametrize("index_bytes", [2**20, 2500])
def test_matches_reference_across_overlap_lengths_and_edge_cases(spark, index_bytes):
    rng = random.Random(0)
    items = [(n, random_text(rng, n)) for n in range(32)]
    items += [
        (None, random_text(rng, 12)),
        (9, random_text(rng, 15)),
        items[20],
        (99, None),
        (100, "no " * 14),
    ]
    rows = make_edge_case_texts()
    for n in range(400):
        words = (rng.choice(items)[1] or "").split()
        start = rng.choice([0, rng.randrange(len(words) + 1)])
        excerpt = rng.choice([" ", ", ", "\n"]).join(
            words[start : start + rng.randrange(1, 16)]
        )
        rows.append(
            (
                100 + n,
                f"{random_text(rng, n % 7)} {excerpt.replace('x', 'X')}.{random_text(rng, n % 3)}",
            )
        )

    docs_df = support.with_conflicting_columns(
        make_documents_df(spark, rows), "items", "hit_spans"
    )
    benchmark_df = spark.createDataFrame(items, ITEMS_SCHEMA)
    actual = find_contamination(
        docs_df, benchmark_df, index_bytes=index_bytes
    ).collect()
    assert actual_contamination(actual) == Counter(expected_contamination(rows, items))
    assert 50 < sum(row.contaminated for row in actual) < 350
    support.assert_conflicting_columns_preserved(actual)


def test_spans_never_cross_documents_or_items(spark):
    first = "a b c d e f g h i j"
    second = "k l m n o p q r s t"
    rows = [
        (1, first[:9]),
        (2, first[10:]),
        (3, f"{first[10:]} {second[:9]}"),
        (4, f"z {first}"),
    ]
    benchmark_df = spark.createDataFrame([(1, first), (2, second)], ITEMS_SCHEMA)
    actual = find_contamination(
        make_documents_df(spark, rows, 1).sort("doc_id"), benchmark_df
    ).collect()
    assert [row.hit_spans for row in actual] == [[], [], [], [(1, 11)]]


def test_handles_empty_documents_or_benchmark(spark):
    empty_df, single_item_df = (
        spark.createDataFrame(rows, ITEMS_SCHEMA) for rows in ([], [(1, "a b")])
    )
    assert (
        find_contamination(make_documents_df(spark, []), single_item_df).collect() == []
    )
    actual = find_contamination(
        make_documents_df(spark, [(1, "a b")]), empty_df
    ).collect()
    assert list(actual_contamination(actual)) == [(1, 2, 0, (), False)]


def test_winnowing_selects_about_two_in_seven_ngrams():
    words = Words.of(
        pa.array([random_text(random.Random(1), 7000)]), ALPHANUMERIC_WORDS
    )
    assert len(winnow(words, 10)[0]) == pytest.approx(2000, rel=0.05)


def test_query_matches_reference_on_sample_data(spark, data_dir):
    tables = (
        read_table(spark, data_dir, name).collect()
        for name in ("documents", "benchmark")
    )
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            contaminated,
        )
        for doc_id, n_words, n_hit, ids, contaminated in expected_contamination(*tables)
    ]
    assert sorted(queries.benchmark_contamination(spark, data_dir).collect()) == sorted(
        expected
    )
