"""Tests for word- and byte-level substring deduplication against a sliding-window reference."""

import hashlib
import os
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskloom.llm import queries, suffix_dedup
from riskloom.llm.repeats import Corpus
from riskloom.llm.string_merge import front_code, front_decode, merge_runs
from riskloom.llm.substring_dedup import Cover, difference_cover, remove_repeated_words
from riskloom.llm.suffix_dedup import SuffixSort, remove_repeated_bytes
from riskloom.sources.tables import read_table
from tests.llm import support
from tests.llm.support import (
    to_multiset,
    make_documents_df,
    make_edge_case_texts,
    random_text,
)


def expected_removals(rows, tokenize, length):
    """Yield `(doc_id, retained tokens, removal mask)`, removing windows seen under a lower ID."""
    rows = [(doc_id, tokenize((text or "").encode())) for doc_id, text, *_ in rows]
    min_rank_by_window = {}
    for doc_id, tokens in sorted(rows, key=lambda row: support.rank(row[0])):
        for start in range(len(tokens) - length + 1):
            min_rank_by_window.setdefault(
                tokens[start : start + length], support.rank(doc_id)
            )
    for doc_id, tokens in rows:
        removal_mask = [False] * len(tokens)
        for start in range(len(tokens) - length + 1):
            if min_rank_by_window[tokens[start : start + length]] < support.rank(
                doc_id
            ):
                removal_mask[start : start + length] = [True] * length
        yield doc_id, [
            token for token, is_removed in zip(tokens, removal_mask) if not is_removed
        ], removal_mask


def expected_words(rows, window=13):
    removals = expected_removals(rows, lambda text: tuple(text.split()), window)
    return [
        (doc_id, len(mask), sum(mask), b" ".join(retained).decode())
        for doc_id, retained, mask in removals
    ]


def expected_bytes(rows, length=50):
    return [
        (
            doc_id,
            len(mask),
            sum(mask),
            sum(is_removed for is_removed, _ in groupby(mask)),
            bytes(retained),
        )
        for doc_id, retained, mask in expected_removals(rows, bytes, length)
    ]


def word_results(rows):
    return to_multiset(rows, "doc_id", "n_words", "n_removed", "kept_text")


def byte_results(rows):
    return Counter(
        (r.doc_id, r.n_bytes, r.n_removed, len(r.removed), r.kept_bytes) for r in rows
    )


def make_overlapping_texts(seed, vocabulary, max_span_length):
    """Build texts from spans of earlier ones so that matches occur at all lengths and offsets."""
    rng, texts = random.Random(seed), []
    for _ in range(60):
        text = rng.choices(vocabulary, k=rng.randrange(max_span_length))
        for source in rng.choices(texts, k=4) if texts else ():
            start = rng.randrange(len(source) + 1)
            text += source[start : start + rng.randrange(max_span_length)]
            text += rng.choices(vocabulary, k=rng.randrange(3))
        texts.append(text)
    return list(zip(rng.sample(range(1000), 60), map("".join, texts)))


def test_word_dedup_handles_edge_case_rows(spark, as_on_a_cluster):
    docs_df = support.with_conflicting_columns(
        make_documents_df(spark, make_edge_case_texts()), "n_words", "variant"
    )
    rows = remove_repeated_words(docs_df).collect()
    assert word_results(rows) == Counter(expected_words(make_edge_case_texts()))
    support.assert_conflicting_columns_preserved(rows)


def test_byte_dedup_handles_edge_case_rows(spark, as_on_a_cluster):
    docs_df = support.with_conflicting_columns(
        make_documents_df(spark, make_edge_case_texts()), "n_bytes", "variant"
    )
    rows = remove_repeated_bytes(docs_df).collect()
    assert byte_results(rows) == Counter(expected_bytes(make_edge_case_texts()))
    support.assert_conflicting_columns_preserved(rows)


@pytest.mark.parametrize(
    ("window", "period"), [(13, None), (13, 13), (1, None), (40, 35)]
)
def test_removes_repeated_words_at_every_alignment(spark, window, period):
    rows = make_overlapping_texts(
        window, ["a ", "b\n", "A ", "é c ", "long" * 5 + " "], 3 * window + 3
    )
    deduplicated_df = remove_repeated_words(
        make_documents_df(spark, rows), window, period
    )
    assert word_results(deduplicated_df.collect()) == Counter(
        expected_words(rows, window)
    )


@pytest.mark.parametrize("length", [8, 20, 50, 255])
def test_removes_repeated_bytes_at_every_alignment(spark, length):
    rows = make_overlapping_texts(length, "a\0é語", 2 * length)
    deduplicated_df = remove_repeated_bytes(make_documents_df(spark, rows), length)
    assert byte_results(deduplicated_df.collect()) == Counter(
        expected_bytes(rows, length)
    )


def test_byte_dedup_detects_hot_ngrams_and_stays_exact(spark):
    rng = random.Random(1)
    boilerplate = "this made-up notice stands in every document"
    rows = [
        (n, f"{random_text(rng, 3, 40)} {boilerplate} {random_text(rng, 3, 40)}")
        for n in range(12_000)
    ]
    docs_df = make_documents_df(spark, rows)
    sort_without_hot_grams = SuffixSort(50, 24, np.empty(0, np.uint64))
    assert len(
        suffix_dedup._find_hot_grams(
            Corpus.measure(docs_df, "doc_id", "text"), sort_without_hot_grams
        )
    )
    assert byte_results(remove_repeated_bytes(docs_df).collect()) == Counter(
        expected_bytes(rows)
    )


@pytest.mark.parametrize("remove", [remove_repeated_words, remove_repeated_bytes])
def test_handles_empty_table_and_null_text(spark, remove):
    assert remove(make_documents_df(spark, [])).collect() == []
    assert [
        row.n_removed for row in remove(make_documents_df(spark, [(1, None)])).collect()
    ] == [0]


def test_queries_on_sample_data(spark, tiny_dir):
    rows = read_table(spark, tiny_dir, "documents").collect()
    expected_word_rows = [
        (*r[:-1], hashlib.sha256(r[-1].encode()).hexdigest())
        for r in expected_words(rows)
    ]
    expected_byte_rows = [
        (*r[:-1], hashlib.sha256(r[-1]).hexdigest()) for r in expected_bytes(rows)
    ]
    assert sorted(queries.repeated_word_removal(spark, tiny_dir).collect()) == sorted(
        expected_word_rows
    )
    assert sorted(queries.repeated_byte_removal(spark, tiny_dir).collect()) == sorted(
        expected_byte_rows
    )


@pytest.mark.parametrize("period", [1, 2, 7, 13, 21, 32, 50, 100])
def test_difference_cover_is_small_and_covers_all_residues(period):
    cover = difference_cover(period)
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))
    assert len(cover) <= 2 * period**0.5 + 2


def test_only_cover_positions_are_hashed():
    rows, _ = Cover.of(13, 7).anchor_hashes(
        pa.array([random_text(random.Random(0), 706)])
    )
    assert len(rows) == 300


def front_code_strings(strings):
    matrix = np.array([list(s.ljust(6, b"\0")) for s in strings], np.uint8).reshape(
        -1, 6
    )
    return front_code(matrix, np.array([len(s) for s in strings], np.uint8))


@given(
    st.lists(
        st.lists(st.text("\0ab", max_size=6).map(str.encode)).map(sorted), max_size=9
    )
)
def test_merge_runs_yields_sorted_order_and_lcp_lengths(runs):
    assert [
        [s for _, s in front_decode(front_code_strings(run), len(run))] for run in runs
    ] == runs
    iterators = [iter(run) for run in runs]
    merged = list(
        merge_runs([front_decode(front_code_strings(run), len(run)) for run in runs])
    )
    strings = [next(iterators[run_index]) for run_index, _ in merged]
    assert strings == sorted(s for run in runs for s in run)
    pairs = zip([b"", *strings], strings)
    assert [lcp for _, lcp in merged] == [
        len(os.path.commonprefix(pair)) for pair in pairs
    ]
