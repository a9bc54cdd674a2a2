"""Deduplicate word sequences across documents using anchors sampled with a difference cover.

A difference cover modulo `v` is a set of residues whose differences give every residue. For any
two positions, some common shift of less than `v` therefore moves both onto the cover. So two equal
windows of `n` words contain an equal anchor of `n - v + 1` words at the same offset, and both
anchors start at cover positions. Only those positions are hashed, and only anchors shared with
another document are extended to full windows.
"""

from dataclasses import dataclass
from functools import partial
from itertools import combinations, count
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from riskloom.llm.arrays import above_run_minimum, merge_spans, complement_slices
from riskloom.llm.columns import SPANS_TYPE
from riskloom.llm.repeats import (
    MARK_FIELDS,
    Corpus,
    shuffle_and_mark,
    marked_anchor_mask,
    new_records,
    mark_shared_anchors,
    unpack,
)
from riskloom.llm.text import SPACED_WORDS, Words, to_utf8_bytes

LARGEST_SEARCHED_PERIOD = 31

_WINDOW_DTYPE = np.dtype(
    [*MARK_FIELDS, ("route", "<u4"), ("check", "<u4"), ("hash", "<u8")]
)


def remove_repeated_words(
    docs: DataFrame,
    window: int = 13,
    period: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs in a document with a smaller id.

    Adds `n_words`, `n_removed`, `removed` (half-open spans of word indices) and `kept_text` (the
    remaining words, joined by single spaces). Words are split on ASCII whitespace and compared
    without normalization, using a 96-bit fingerprint. `period` defaults to half a window and only
    affects performance.

    Null and empty texts have no words, and long texts are never truncated. Duplicates within a
    document are kept. Rows with the same id, including duplicate rows, are not deduplicated against
    each other, and null ids are ordered last. Empty input gives an empty result.
    """
    cover = Cover.of(window, period or (window + 1) // 2)
    corpus = Corpus.measure(docs, id_col, text_col)
    shared_anchors = mark_shared_anchors(corpus, cover.anchor_hashes)
    duplicates = shuffle_and_mark(
        corpus.texts(shared_anchors),
        corpus.buckets,
        partial(_extend_anchors, cover),
        _split_duplicate_windows,
        _resolve_duplicate_windows,
    )
    return corpus.rewrite(duplicates, _make_window_remover(window))


def difference_cover(period: int) -> list[int]:
    """Return a difference cover: minimal for small periods, else about `2 * sqrt(period)` long."""
    if period > LARGEST_SEARCHED_PERIOD:
        root = isqrt(period - 1) + 1
        return sorted(
            {*range(root), *(step * root % period for step in range(root + 1))}
        )
    candidates = (
        (0, *rest) for size in count() for rest in combinations(range(1, period), size)
    )
    return next(
        list(residues)
        for residues in candidates
        if len({(a - b) % period for a in residues for b in residues}) == period
    )


@dataclass(frozen=True)
class Cover:
    """The window length, the anchor length and a mask of the residues at which anchors start."""

    window: int
    anchor: int
    covered: np.ndarray

    @classmethod
    def of(cls, window: int, period: int) -> "Cover":
        if not 1 <= period <= window:
            raise ValueError(
                "The period must lie between 1 and the length of a window."
            )
        return cls(
            window,
            window - period + 1,
            np.isin(range(period), difference_cover(period)),
        )

    def anchors(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and word position of every anchor."""
        rows, positions = words.windows(self.anchor)
        is_anchor = self.covered[(positions - words.firsts[rows]) % len(self.covered)]
        return rows[is_anchor], positions[is_anchor]

    def anchor_hashes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and hash of every anchor."""
        words = Words.of(texts, SPACED_WORDS)
        rows, positions = self.anchors(words)
        return rows, words.gram_hashes(positions, self.anchor)


def _extend_anchors(cover: Cover, batch: pa.RecordBatch) -> np.ndarray:
    """Extend each shared anchor in both directions to all the windows that contain it.

    Equal windows are then grouped by fingerprint, so an anchor shared by many documents costs one
    record per occurrence rather than one per pair.
    """
    words = Words.of(batch["text"], SPACED_WORDS)
    rows, positions = cover.anchors(words)
    shared_flags = np.zeros(len(words.hashes) + 1, np.int32)
    shared_flags[positions[marked_anchor_mask(batch, rows)] + 1] = 1
    prefix_sums = np.cumsum(shared_flags)

    rows, starts = words.windows(cover.window)
    has_shared_anchor = (
        prefix_sums[starts + cover.window - cover.anchor + 1] > prefix_sums[starts]
    )
    rows = rows[has_shared_anchor]
    starts = starts[has_shared_anchor]
    windows = new_records(batch, rows, _WINDOW_DTYPE)
    windows["mark"] = starts - words.firsts[rows]
    windows["hash"] = words.gram_hashes(starts, cover.window)
    second_hash = words.gram_hashes(starts, cover.window, seed=1)
    windows["route"], windows["check"] = second_hash >> 32, second_hash.astype(
        np.uint32
    )
    return windows


def _split_duplicate_windows(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split windows into duplicates, which also occur under a smaller id, and the rest."""
    order = np.lexsort((windows["check"], windows["hash"]))
    is_duplicate = np.empty(len(windows), bool)
    is_duplicate[order] = above_run_minimum(
        *(windows[name][order] for name in ("id", "hash", "check"))
    )
    return windows.compress(is_duplicate), windows.compress(~is_duplicate)


def _resolve_duplicate_windows(parcels: list[bytes]) -> np.ndarray:
    return _split_duplicate_windows(unpack(parcels, _WINDOW_DTYPE))[0]


def _make_window_remover(window: int):
    """Build a UDF that maps a text and its duplicate window offsets to the output columns."""
    schema = StructType.fromDDL(
        f"n_words long, n_removed long, removed {SPANS_TYPE}, kept_text string"
    )
    arrow_type = to_arrow_type(schema)

    @arrow_udf(schema)
    def remove_windows(texts: pa.Array, marks: pa.Array) -> pa.Array:
        rows = []
        for text, starts in zip(to_utf8_bytes(texts), marks):
            words, starts = text.split(), starts.values.to_numpy()
            spans = merge_spans(starts, starts + window)
            kept_text = b" ".join(
                filter(
                    None, (b" ".join(words[part]) for part in complement_slices(spans))
                )
            )
            rows.append(
                (len(words), sum(end - start for start, end in spans), spans, kept_text)
            )
        return pa.array(rows, arrow_type)

    return remove_windows
