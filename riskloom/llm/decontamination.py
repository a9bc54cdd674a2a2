"""Detect benchmark passages in training documents using winnowing.

Winnowing selects the minimum of every `w` consecutive `k`-gram hashes as a fingerprint. A shared
span of `w + k - 1` words contains one full window, which yields the same fingerprint on both
sides. Joining on fingerprints therefore finds every shared span of that length, and extending each
hit word by word gives the span's boundaries.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    lit,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from riskloom.llm.arrays import (
    slice_by_size,
    merge_spans,
    concat_ranges,
    find_runs,
    sliding_window_argmin,
)
from riskloom.llm.columns import SPANS_TYPE, column, text_or_empty, with_fields
from riskloom.llm.text import ALPHANUMERIC_WORDS, ROW_BYTES, Words, text_slices
from riskloom.session import cut_lineage

INDEX_BYTES = 32 * 2**20
HIT_EXTENSION_BATCH_SIZE = 2**18
FILTER_BITS = 22


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Find the document spans that match `window` consecutive words of a benchmark item.

    Adds `n_words`, `n_hit`, `hit_spans` (half-open ranges of word indices), `items` (the distinct
    matched item ids, sorted as strings) and `contaminated`. Words are runs of ASCII letters, digits
    and non-ASCII characters, with A-Z lowercased. An item shorter than `window` must match in full.

    The benchmark's fingerprints are broadcast and the documents are not shuffled. A benchmark
    larger than `index_bytes` is split into shards of about that size, with one pass per shard.

    Null and empty texts have no words in either input, and texts are never truncated. An item with
    a null id produces hits but is not listed; items that share an id are listed once. Document rows
    are processed independently, and an empty benchmark flags no documents.
    """
    items_df = benchmark.select(
        column(item_id_col).cast("string").alias("id"),
        text_or_empty(item_text_col).alias("text"),
    ).distinct()
    (total_bytes,) = items_df.agg(F.sum(octet_length("text") + ROW_BYTES)).first()
    n_shards = (total_bytes or 0) // index_bytes + 1

    prev_hits = array().cast(SPANS_TYPE), array().cast("array<string>")
    for shard in range(n_shards):
        shard_items = items_df.where(
            pmod(xxhash64("id", "text"), lit(n_shards)) == shard
        ).toArrow()
        search_udf = _make_index_searcher(BenchmarkIndex.of(shard_items, window))
        docs = with_fields(
            cut_lineage(docs) if shard else docs,
            search_udf(text_or_empty(text_col), *prev_hits),
        )
        prev_hits = col("hit_spans"), col("items")
    return docs.withColumn("contaminated", col("n_hit") > 0)


def winnow(
    words: Words, window: int, text_mask: np.ndarray | bool = True
) -> tuple[np.ndarray, ...]:
    """Return the text index, position and hash of the fingerprints for all `window`-word spans.

    Only the texts selected by `text_mask` are fingerprinted.
    """
    ngram_size = (window + 1) // 2
    ngram_hashes = words.gram_hashes(
        np.arange(len(words.hashes) - ngram_size + 1), ngram_size
    )
    starts = concat_ranges(
        words.firsts, np.maximum(words.counts - window + 1, 0) * text_mask
    )
    min_positions = sliding_window_argmin(ngram_hashes, window - ngram_size + 1)[starts]
    positions = min_positions[find_runs(min_positions)[0]]
    return (
        np.searchsorted(words.firsts, positions, "right") - 1,
        positions,
        ngram_hashes[positions],
    )


@dataclass(frozen=True)
class Fingerprints:
    """Item fingerprints for one window length, sorted by hash. `seen` is a lookup prefilter."""

    window: int
    items: np.ndarray
    positions: np.ndarray
    hashes: np.ndarray
    seen: np.ndarray

    @classmethod
    def of(cls, words: Words, window: int, item_mask: np.ndarray) -> "Fingerprints":
        items, positions, hashes = winnow(words, window, item_mask)
        order = np.argsort(hashes)
        seen = np.zeros(2 ** min(FILTER_BITS, len(hashes).bit_length() + 5), bool)
        seen[hashes & np.uint64(len(seen) - 1)] = True
        return cls(window, items[order], positions[order], hashes[order], seen)

    def join(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield index pairs of input hashes and matching fingerprints, in bounded batches."""
        candidates = np.flatnonzero(self.seen[hashes & np.uint64(len(self.seen) - 1)])
        starts = np.searchsorted(self.hashes, hashes[candidates], "left")
        counts = np.searchsorted(self.hashes, hashes[candidates], "right") - starts
        for batch in slice_by_size(counts, HIT_EXTENSION_BATCH_SIZE):
            yield np.repeat(candidates[batch], counts[batch]), concat_ranges(
                starts[batch], counts[batch]
            )


@dataclass(frozen=True)
class BenchmarkIndex:
    """Benchmark item ids and words, with fingerprints for each distinct window length."""

    ids: list[str | None]
    words: Words
    fingerprints: list[Fingerprints]

    @classmethod
    def of(cls, items: pa.Table, window: int) -> "BenchmarkIndex":
        words = Words.of(items["text"].combine_chunks(), ALPHANUMERIC_WORDS)
        windows = np.minimum(words.counts, window)
        lengths = np.unique(windows[windows > 0]).tolist()
        fingerprints = [
            Fingerprints.of(words, length, windows == length) for length in lengths
        ]
        return cls(items["id"].to_pylist(), words, fingerprints)

    def matches(
        self, words: Words
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, set]]:
        """Yield the text index, span starts, span ends and item ids for matching texts."""
        for index in self.fingerprints:
            rows, positions, hashes = winnow(words, index.window)
            for doc_hits, item_hits in index.join(hashes):
                doc_side = words, rows[doc_hits], positions[doc_hits]
                item_side = (
                    self.words,
                    index.items[item_hits],
                    index.positions[item_hits],
                )
                n_left, n_right = (
                    _extend_matches(doc_side, item_side, step, index.window)
                    for step in (-1, 1)
                )
                verified = np.flatnonzero(n_left + n_right > index.window)
                texts, items = (
                    rows[doc_hits][verified],
                    index.items[item_hits][verified],
                )
                hit_offsets = positions[doc_hits][verified] - words.firsts[texts]
                starts = hit_offsets - n_left[verified] + 1
                ends = hit_offsets + n_right[verified]
                for run_start, count in zip(*find_runs(texts)):
                    run = slice(run_start, run_start + count)
                    ids = {self.ids[item] for item in np.unique(items[run])} - {None}
                    yield texts[run_start], starts[run], ends[run], ids


def _extend_matches(
    doc_side: tuple, item_side: tuple, step: int, limit: int
) -> np.ndarray:
    """Count consecutive matching words from each hit (inclusive) in one direction, up to `limit`.

    Each side is a tuple of its words, the text index of each hit and the position of each hit.
    """
    max_lengths = limit
    for words, texts, positions in (doc_side, item_side):
        hit_offsets = positions - words.firsts[texts]
        max_lengths = np.minimum(
            max_lengths,
            hit_offsets + 1 if step < 0 else words.counts[texts] - hit_offsets,
        )

    match_lengths, active = np.zeros(len(max_lengths), np.int64), np.arange(
        len(max_lengths)
    )
    for distance in range(limit):
        active = active[max_lengths[active] > distance]
        doc_hashes, item_hashes = (
            w.hashes[pos[active] + step * distance]
            for w, _, pos in (doc_side, item_side)
        )
        active = active[doc_hashes == item_hashes]
        match_lengths[active] += 1
    return match_lengths


def _make_index_searcher(index: BenchmarkIndex):
    """Build a UDF that merges a text's matches in `index` into the spans and items found so far."""
    result_schema = StructType.fromDDL(
        f"n_words long, n_hit long, hit_spans {SPANS_TYPE}, items array<string>"
    )
    arrow_type = to_arrow_type(result_schema)

    @arrow_udf(result_schema)
    def find_benchmark_hits(
        texts: pa.Array, prev_spans: pa.Array, prev_items: pa.Array
    ) -> pa.Array:
        spans = [
            [(span["start"], span["end"]) for span in row]
            for row in prev_spans.to_pylist()
        ]
        items, n_words = prev_items.to_pylist(), []
        for rows in text_slices(texts):
            words = Words.of(texts[rows], ALPHANUMERIC_WORDS)
            n_words += words.counts.tolist()
            for text_idx, starts, ends, ids in index.matches(words):
                row = rows.start + text_idx
                existing_spans = np.array(spans[row], np.int64).reshape(-1, 2).T
                spans[row] = merge_spans(
                    *np.concatenate([existing_spans, [starts, ends]], axis=1)
                )
                items[row] = sorted(ids.union(items[row]))
        n_hit = [sum(end - start for start, end in row) for row in spans]
        return pa.array(list(zip(n_words, n_hit, spans, items)), arrow_type)

    return find_benchmark_hits
