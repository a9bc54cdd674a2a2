"""Represent batches of texts as flat arrays of bytes, words and word hashes."""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm.arrays import (
    GOLDEN_RATIO_64,
    slice_by_size,
    offsets,
    segment_ids,
    concat_ranges,
    mix64,
)

# Texts are processed in batches of this size to keep temporary arrays small.
BATCH_BYTES = 2**19
ROW_BYTES = 64
PADDING = 256

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def make_translation_table(separators: bytes, fold_case: bool) -> bytes:
    """Build a byte translation table that optionally lowercases, then maps separators to spaces."""
    table = bytes(range(256))
    return re.sub(separators, b" ", table.lower() if fold_case else table)


SPACED_WORDS = make_translation_table(rb"[\x09-\x0D]", fold_case=False)
FOLDED_WORDS = make_translation_table(rb"[\x09-\x0D]", fold_case=True)
ALPHANUMERIC_WORDS = make_translation_table(
    rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]", fold_case=True
)


def text_slices(texts: pa.Array, target_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Return slices of whole rows, each covering about `target_bytes` bytes."""
    return slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + ROW_BYTES, target_bytes
    )


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert each text to UTF-8 bytes, treating null as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


@dataclass(frozen=True)
class TextBytes:
    """Texts concatenated into one space-separated buffer, with `PADDING` spaces at each end."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes | None = None) -> "TextBytes":
        encoded = to_utf8_bytes(texts)
        padding = b" " * PADDING
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        joined = b" ".join([padding, *encoded, padding])
        data = np.frombuffer(
            joined.translate(translation_table) if translation_table else joined,
            np.uint8,
        )
        return cls(data, PADDING + 1 + offsets(lengths + 1)[:-1], lengths)

    def octets(self) -> np.ndarray:
        """Return a view of the eight bytes starting at each position as a little-endian uint64."""
        return np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

    def hash_ranges(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash over the full contents of each byte range."""
        octets = self.octets()
        hashes = mix64(octets[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        long_ranges = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_ranges] - 1) >> 3
        range_ids = np.repeat(long_ranges, tail_counts)
        byte_offsets = concat_ranges(1, tail_counts) << 3
        tail_blocks = (
            octets[starts[range_ids] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[range_ids] - byte_offsets, 8)]
        )
        tail_blocks = mix64(
            tail_blocks + byte_offsets.view(np.uint64) * GOLDEN_RATIO_64
        )
        hashes[long_ranges] += np.add.reduceat(tail_blocks, offsets(tail_counts)[:-1])
        return mix64(hashes + lengths.view(np.uint64))

    def word_ranges(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start and length of each space-delimited word, and the word count per text."""
        in_word = self.data != ord(" ")
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = boundaries[::2] + 1
        counts = np.diff(np.searchsorted(starts, self.starts), append=len(starts))
        return starts, boundaries[1::2] - boundaries[::2], counts


@dataclass(frozen=True)
class Words:
    """Flattened word hashes for a batch: text `i` has `counts[i]` hashes at offset `firsts[i]`."""

    hashes: np.ndarray
    firsts: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> "Words":
        hashes = [np.empty(0, np.uint64)]
        counts = [np.empty(0, np.int64)]
        for rows in text_slices(texts):
            block = TextBytes.of(texts[rows], translation_table)
            starts, lengths, word_counts = block.word_ranges()
            hashes.append(block.hash_ranges(starts, lengths))
            counts.append(word_counts)
        counts = np.concatenate(counts)
        return cls(np.concatenate(hashes), offsets(counts)[:-1], counts)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and start of each sliding window of `length` words within a text."""
        counts = np.maximum(self.counts - length + 1, 0)
        return segment_ids(counts), concat_ranges(self.firsts, counts)

    def gram_hashes(
        self, positions: np.ndarray, length: int, seed: int = 0
    ) -> np.ndarray:
        """Hash the n-gram of `length` words at each position. Seeds give independent hashes."""
        word_hashes = mix64(self.hashes + np.uint64(seed)) if seed else self.hashes
        hashes = np.zeros(len(positions), np.uint64)
        for offset in range(length):
            hashes *= GOLDEN_RATIO_64
            hashes += word_hashes[offset:][positions]
        return mix64(hashes)
