"""Deduplicate byte substrings using a sparse suffix array built by a distributed merge sort.

1. Each substring of the target length is anchored at its minimizer, the n-gram with the smallest
   hash. Equal substrings have the same minimizer and adjacent ones usually do, so few suffixes
   start at an anchor. Those whose n-gram occurs in no other document cannot be part of a duplicate
   and are not sorted.
2. Each task sorts its suffixes, truncated to the end of their substrings, and emits front-coded
   runs. The suffix array is partitioned by a hash of the leading n-gram, which needs no range
   boundaries and co-locates all suffixes with a relevant common prefix.
3. A loser tree merges the runs of a partition and also yields its longest common prefix (LCP) array.
4. Two substrings are equal if their suffixes lie in the same LCP interval and their left contexts,
   the few preceding bytes shuffled with each suffix, also match. Equality is checked on bytes;
   hashes are only used for partitioning.
"""

from dataclasses import dataclass, replace
from itertools import chain

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from riskloom.llm.arrays import (
    GOLDEN_RATIO_64,
    MIX_MULTIPLIERS,
    above_run_minimum,
    merge_spans,
    offsets,
    complement_slices,
    concat_ranges,
    find_runs,
    mix64,
    sliding_window_argmin,
)
from riskloom.llm.columns import SPANS_TYPE
from riskloom.llm.repeats import (
    MARK_FIELDS,
    Corpus,
    shuffle_and_mark,
    marked_anchor_mask,
    new_records,
    pack,
    mark_shared_anchors,
    unpack,
)
from riskloom.llm.string_merge import (
    common_prefix_lengths,
    front_code,
    front_decode,
    merge_runs,
)
from riskloom.llm.text import TextBytes, text_slices, to_utf8_bytes

# Minimum occurrences for an n-gram to count as hot, raised as needed to respect MAX_HOT_GRAMS.
HOT_OCCURRENCES = 4096
MAX_HOT_GRAMS = 2**22
SAMPLED_OCCURRENCES = 16

# A mark packs a span's start into its high bits and the span's length into its low bits.
_LENGTH_BITS = 9


def remove_repeated_bytes(
    docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove every substring of `length` bytes that also occurs in a document with a smaller id.

    Adds `n_bytes`, `n_removed`, `removed` (the maximal half-open spans) and `kept_bytes`, which is
    binary because a span may end inside a UTF-8 character. `length` must be between 8 and 255.

    Null and empty texts have no bytes, and long texts are never truncated. Duplicates within a
    document are kept. Rows with the same id, including duplicate rows, are not deduplicated against
    each other, and null ids are ordered last. Empty input gives an empty result.
    """
    if not 8 <= length <= 255:
        raise ValueError("The length of a repeat must lie between 8 and 255 bytes.")
    corpus = Corpus.measure(docs, id_col, text_col)
    sorter = SuffixSort(
        length, gram=max(8, length // 16 * 8), hot=np.empty(0, np.uint64)
    )
    shared_anchors = mark_shared_anchors(corpus, sorter.anchor_hashes)
    sorter = replace(sorter, hot=_find_hot_grams(corpus, sorter))
    duplicates = shuffle_and_mark(
        corpus.texts(shared_anchors),
        corpus.buckets,
        sorter.suffixes,
        sorter.sort,
        sorter.merge,
        sorter.encode,
    )
    return corpus.rewrite(duplicates, _make_span_remover())


@dataclass(frozen=True)
class SuffixSort:
    """Executor-side steps of the suffix sort. A suffix record covers all substrings of one anchor.

    `right` holds the `after` bytes starting at the anchor, and `left` holds the `before` preceding
    bytes in reverse order. Both are zero-padded. The mark encodes the span of all these bytes.
    """

    length: int
    gram: int
    hot: np.ndarray

    @property
    def reach(self) -> int:
        """The maximum distance from the start of a substring to its anchor."""
        return self.length - self.gram

    @property
    def satellite(self) -> list[tuple]:
        """The metadata fields shuffled with the front-coded suffixes."""
        return [*MARK_FIELDS, ("after", "u1"), ("before", "u1")]

    def anchor_hashes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and n-gram hash of every anchor."""
        return self._anchors(TextBytes.of(texts))[:2]

    def suffixes(self, batch: pa.RecordBatch) -> np.ndarray:
        """Build suffix records for the shared anchors in a batch.

        The suffixes of a hot n-gram would skew one partition, so each of their substrings gets its
        own record instead, partitioned by a hash of all its bytes.
        """
        block = TextBytes.of(batch["text"])
        anchors = self._anchors(block)
        is_shared = marked_anchor_mask(batch, anchors[0])
        is_hot = is_shared & np.isin(anchors[1], self.hot)
        rows, _, _, span_starts, counts = (values[is_hot] for values in anchors)
        starts = concat_ranges(span_starts, counts)
        substring_hashes = block.hash_ranges(starts, np.full_like(starts, self.length))
        hot_anchors = (
            np.repeat(rows, counts),
            substring_hashes,
            starts,
            starts,
            np.ones_like(starts),
        )
        rows, hashes, positions, span_starts, counts = (
            np.concatenate([values[is_shared & ~is_hot], hot_values])
            for values, hot_values in zip(anchors, hot_anchors)
        )

        context_fields = [
            ("right", "u1", (self.length,)),
            ("left", "u1", (self.reach,)),
        ]
        records = new_records(
            batch, rows, [*self.satellite, ("route", "<u4"), *context_fields]
        )
        span_lengths = counts + self.length - 1
        left_lengths = positions - span_starts
        records["mark"] = (
            span_starts - block.starts[rows]
        ) << _LENGTH_BITS | span_lengths
        records["route"] = hashes.astype(np.uint32)
        records["before"], records["after"] = left_lengths, span_lengths - left_lengths
        right = sliding_window_view(block.data, self.length)[positions]
        left = sliding_window_view(block.data, self.reach)[positions - self.reach, ::-1]
        records["right"] = right * _length_mask(records["after"], self.length)
        records["left"] = left * _length_mask(records["before"], self.reach)
        return records

    def sort(self, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort a task's suffixes and split off exact duplicates of a suffix with a smaller id."""
        keys = np.column_stack(
            [suffixes[name] for name in ("right", "after", "left", "before")]
        )
        keys = _as_strings(keys)
        order = np.argsort(keys, kind="stable")
        is_duplicate = above_run_minimum(suffixes["id"][order], keys[order])
        return suffixes.take(order[is_duplicate]), suffixes.take(order[~is_duplicate])

    def encode(self, run: np.ndarray) -> bytes:
        """Serialize and compress a sorted run: front-coded suffixes, left contexts and metadata."""
        parts = (
            front_code(run["right"], run["after"]),
            run["left"][_length_mask(run["before"], self.reach)].tobytes(),
            pack(run[[name for name, _ in self.satellite]].astype(self.satellite)),
        )
        sizes = np.array([len(part) for part in parts], "<u4")
        return sizes.tobytes() + pa.compress(b"".join(parts), "zstd", asbytes=True)

    def merge(self, payloads: list[bytes]) -> np.ndarray:
        """Merge the runs of a partition and mark substrings that also occur under a smaller id."""
        encoded_runs, left_contexts, metadata = zip(*map(_split_payload, payloads))
        suffixes = unpack(metadata, self.satellite)
        left = np.zeros((len(suffixes), self.reach), np.uint8)
        left[_length_mask(suffixes["before"], self.reach)] = np.frombuffer(
            b"".join(left_contexts), np.uint8
        )

        counts = [len(part) // suffixes.itemsize for part in metadata]
        merged = merge_runs(list(map(front_decode, encoded_runs, counts)))
        run_ids, lcps = (
            np.fromiter(chain.from_iterable(merged), np.int32).reshape(-1, 2).T
        )
        suffix_array = np.empty(len(suffixes), np.int64)
        suffix_array[np.argsort(run_ids, kind="stable")] = np.arange(len(suffixes))
        return self._repeated(suffixes.take(suffix_array), lcps, left[suffix_array])

    def _repeated(
        self, suffixes: np.ndarray, lcps: np.ndarray, left: np.ndarray
    ) -> np.ndarray:
        """Filter sorted suffixes to those with duplicate substrings, marking the duplicate span."""
        ids, left_lengths, right_lengths = (
            suffixes[name].astype(np.int64) for name in ("id", "before", "after")
        )
        left_order = np.argsort(
            _as_strings(np.column_stack([left, suffixes["before"]]))
        )
        left_lcps = common_prefix_lengths(left[left_order], left_lengths[left_order])
        left_rank = np.argsort(left_order)

        min_shift = np.full(len(ids), self.reach)
        max_shift = np.full(len(ids), -1)
        for shift in range(self.reach + 1):
            candidates = np.flatnonzero(
                (left_lengths >= shift) & (right_lengths >= self.length - shift)
            )
            interval_ids = np.cumsum(lcps < self.length - shift)[candidates]
            substring_keys = (
                interval_ids << 32 | np.cumsum(left_lcps < shift)[left_rank[candidates]]
            )
            order = np.argsort(substring_keys, kind="stable")
            candidates = candidates[order]
            duplicates = candidates[
                above_run_minimum(ids[candidates], substring_keys[order])
            ]
            min_shift[duplicates], max_shift[duplicates] = (
                np.minimum(min_shift[duplicates], shift),
                shift,
            )

        # All substrings of a suffix record contain its anchor, so duplicates form a single span.
        start = (suffixes["mark"] >> _LENGTH_BITS) + left_lengths - max_shift
        suffixes["mark"] = start << _LENGTH_BITS | (self.length + max_shift - min_shift)
        return suffixes.compress(max_shift >= 0)

    def _anchors(self, block: TextBytes) -> tuple[np.ndarray, ...]:
        """Return each anchor's row, hash, position, first substring offset and substring count."""
        octets = block.octets() * GOLDEN_RATIO_64
        octets ^= octets >> 29
        gram_hashes = np.zeros(len(block.data) - self.gram + 1, np.uint64)
        for offset in range(0, self.gram, 8):
            gram_hashes += octets[offset : offset + len(gram_hashes)]
            gram_hashes *= MIX_MULTIPLIERS[0]
        starts = concat_ranges(
            block.starts, np.maximum(block.lengths - self.length + 1, 0)
        )
        minimizers = sliding_window_argmin(gram_hashes, self.reach + 1)[starts]
        run_starts, counts = find_runs(minimizers)
        positions = minimizers[run_starts]
        rows = np.searchsorted(block.starts, positions, "right") - 1
        return (
            rows,
            mix64(gram_hashes[positions]),
            positions,
            starts[run_starts],
            counts,
        )


def _find_hot_grams(corpus: Corpus, sorter: SuffixSort) -> np.ndarray:
    """Return the hashes of very frequent anchor n-grams, estimated from a sample of documents.

    They only affect partitioning, never the result. No text has more anchors than bytes, which
    limits the number of hot n-grams to about `MAX_HOT_GRAMS`.
    """

    def extract_hashes(batches):
        for batch in batches:
            for rows in text_slices(batch["text"]):
                hashes = sorter.anchor_hashes(batch["text"][rows])[1]
                yield pa.record_batch({"gram": hashes.view(np.int64)})

    sample_modulus = (
        max(HOT_OCCURRENCES, corpus.total_bytes // MAX_HOT_GRAMS) // SAMPLED_OCCURRENCES
    )
    sample = corpus.texts().where(
        pmod(xxhash64("id", "variant"), lit(sample_modulus)) == 0
    )
    gram_counts = sample.mapInArrow(extract_hashes, "gram long").groupBy("gram").count()
    hot_grams = (
        gram_counts.where(col("count") >= SAMPLED_OCCURRENCES).select("gram").toArrow()
    )
    return hot_grams["gram"].to_numpy().view(np.uint64)


def _length_mask(lengths: np.ndarray, width: int) -> np.ndarray:
    return np.arange(width, dtype=np.uint8) < lengths[:, None]


def _as_strings(matrix: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(matrix).view(f"S{matrix.shape[1]}").ravel()


def _split_payload(parcel: bytes) -> list[bytes]:
    sizes = np.frombuffer(parcel, "<u4", 3)
    boundaries = offsets(sizes).tolist()
    decompressed = pa.decompress(
        parcel[sizes.nbytes :], boundaries[-1], "zstd", asbytes=True
    )
    return [decompressed[start:end] for start, end in zip(boundaries, boundaries[1:])]


def _make_span_remover():
    """Build a UDF that maps a text and its marked spans to the output columns."""
    schema = StructType.fromDDL(
        f"n_bytes long, n_removed long, removed {SPANS_TYPE}, kept_bytes binary"
    )
    arrow_type = to_arrow_type(schema)

    @arrow_udf(schema)
    def remove_spans(texts: pa.Array, marks: pa.Array) -> pa.Array:
        rows = []
        for text, doc_marks in zip(to_utf8_bytes(texts), marks):
            starts, lengths = np.divmod(doc_marks.values.to_numpy(), 1 << _LENGTH_BITS)
            spans = merge_spans(starts, starts + lengths)
            kept_bytes = b"".join([text[part] for part in complement_slices(spans)])
            rows.append((len(text), len(text) - len(kept_bytes), spans, kept_bytes))
        return pa.array(rows, arrow_type)

    return remove_spans
