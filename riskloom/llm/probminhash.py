"""Weighted word shingles, ProbMinHash signatures and exact probability Jaccard similarity."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from riskloom.llm.arrays import (
    GOLDEN_RATIO_64,
    offsets,
    segment_ids,
    concat_ranges,
    find_runs,
    mix64,
)
from riskloom.llm.text import FOLDED_WORDS, Words, text_slices

# Shingle hashes use 48 bits, leaving room for the text index in a 64-bit sort key.
_SHINGLE_BITS = 48


@dataclass(frozen=True)
class Shingles:
    """The distinct shingles of a batch of texts, sorted within each text and weighted by frequency.

    Text `i` has `counts[i]` shingles, starting at offset `firsts[i]`.
    """

    hashes: np.ndarray
    weights: np.ndarray
    firsts: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, length: int) -> "Shingles":
        chunks = [
            _weighted_shingles(Words.of(texts[rows], FOLDED_WORDS), length)
            for rows in text_slices(texts)
        ]
        hashes, weights, counts = map(np.concatenate, zip(*chunks))
        return cls(hashes, weights, offsets(counts)[:-1], counts)

    def signatures(self, size: int) -> np.ndarray:
        """Compute a ProbMinHash signature of `size` 16-bit registers for each text.

        Each shingle generates Poisson arrivals, with its weight as the rate, at random registers.
        A register stores 16 hash bits of the earliest shingle to arrive, so two texts match in a
        register with probability equal to their probability Jaccard. A shingle stops once its
        arrival time exceeds that of every register, usually after one arrival. The remaining
        shingles draw arrivals in increasingly large batches.
        """
        min_times = np.full(len(self.counts) * size, np.inf)
        register_values = np.zeros(len(min_times), np.uint16)
        seeds = mix64(self.hashes)
        text_ids = segment_ids(self.counts)
        scales = 1 / self.weights
        elapsed, n_draws = np.zeros(len(seeds)), 0
        while len(seeds):
            steps = np.arange(n_draws, n_draws + 1 + n_draws // 2, dtype=np.uint64)[
                :, None
            ]
            random_bits = mix64(seeds + steps * GOLDEN_RATIO_64)
            intervals = (
                -np.log(((random_bits >> 32).view(np.int64) + 0.5) / 2**32) * scales
            )
            times = elapsed + np.cumsum(intervals, axis=0)
            registers = ((random_bits & 0xFFFFFFFF) * np.uint64(size) >> 32).view(
                np.int64
            )
            registers += text_ids * size
            np.minimum.at(min_times, registers.ravel(), times.ravel())
            earliest_idx = np.flatnonzero(min_times[registers] == times)
            register_values[registers.ravel()[earliest_idx]] = seeds[
                earliest_idx % len(seeds)
            ]

            active = np.flatnonzero(
                times[-1] < min_times.reshape(-1, size).max(axis=1)[text_ids]
            )
            seeds = seeds[active]
            text_ids = text_ids[active]
            scales = scales[active]
            elapsed = times[-1][active]
            n_draws += len(steps)
        return register_values.reshape(-1, size)

    def similarity(self, text_id: int, other_id: int) -> float:
        """Compute the exact probability Jaccard similarity of two texts.

        This is the sum of `1 / sum_j max(x_j/x_i, y_j/y_i)` over shared shingles `i`. When sorted
        by `y/x`, the first term of the max is larger before `i` and the second is larger after it.
        """
        x, y = self._weights_at(text_id, np.array([other_id]))
        only_x = self.weights[self._own(text_id)].sum() - x.sum()
        only_y = y[x == 0].sum()
        x, y = x[x > 0], y[x > 0]
        order = np.argsort(y / x)
        x, y = x[order], y[order]
        return np.sum(
            1 / ((only_x + np.cumsum(x)) / x + (only_y + y.sum() - np.cumsum(y)) / y)
        )

    def similarity_bounds(self, text_id: int, other_ids: np.ndarray) -> np.ndarray:
        """Return upper bounds on `similarity` to many texts, exact when no shingle repeats."""
        x, y = self._weights_at(text_id, other_ids)
        starts = offsets(self.counts[other_ids])[:-1]
        shared_x, shared_y, total_y = (
            np.add.reduceat(values, starts) for values in (x, y * (x > 0), y)
        )
        with np.errstate(divide="ignore"):
            return 1 / (
                self.weights[self._own(text_id)].sum() / shared_x
                + total_y / shared_y
                - 1
            )

    def _own(self, text_id: int) -> slice:
        return slice(self.firsts[text_id], self.firsts[text_id] + self.counts[text_id])

    def _weights_at(
        self, text_id: int, other_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each shingle of `other_ids`, return its weight in `text_id` (or 0) and its own text."""
        span = self._own(text_id)
        other_idx = concat_ranges(self.firsts[other_ids], self.counts[other_ids])
        positions = np.searchsorted(self.hashes[span][:-1], self.hashes[other_idx])
        is_shared = self.hashes[span][positions] == self.hashes[other_idx]
        return self.weights[span][positions] * is_shared, self.weights[other_idx]


def _weighted_shingles(
    words: Words, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return shingle hashes, weights and counts. A text under `length` words is one shingle."""
    text_ids, positions = words.windows(length)
    chunks = [(text_ids, words.gram_hashes(positions, length))]
    for n_words in set(words.counts[words.counts < length].tolist()) - {0}:
        short_ids = np.flatnonzero(words.counts == n_words)
        chunks.append((short_ids, words.gram_hashes(words.firsts[short_ids], n_words)))
    text_ids, hashes = map(np.concatenate, zip(*chunks))

    keys = np.sort(
        text_ids.view(np.uint64) << _SHINGLE_BITS | hashes >> (64 - _SHINGLE_BITS)
    )
    starts, weights = find_runs(keys)
    keys = keys[starts]
    counts = np.bincount(
        (keys >> _SHINGLE_BITS).view(np.int64), minlength=len(words.counts)
    )
    return keys & np.uint64(2**_SHINGLE_BITS - 1), weights, counts
