"""NumPy helpers for hashing, ragged arrays and runs of equal keys."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit hash with full avalanche."""
    values = values ^ (values >> 30)
    values *= MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def segment_ids(counts: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + count)` for each start and count."""
    boundaries = offsets(counts)
    return np.repeat(starts - boundaries[:-1], counts) + np.arange(boundaries[-1])


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive rows with equal keys."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def above_run_minimum(values: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """Return a mask of the values that exceed the minimum of their run of equal keys."""
    starts, counts = find_runs(*keys)
    return values > np.repeat(np.minimum.reduceat(values, starts), counts)


def sliding_window_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window, taking the leftmost on ties.

    Hashes are compared by their upper 32 bits. The selection depends only on the window's
    contents, so identical windows select the same element regardless of position.
    """
    index_mask = np.uint64(0xFFFFFFFF)
    packed_minima = (hashes & ~index_mask) | np.arange(len(hashes), dtype=np.uint64)
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        packed_minima = np.minimum(packed_minima[:-step], packed_minima[step:])
        current_size += step
    return (packed_minima & index_mask).view(np.int64)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most `limit`; an oversized item gets its own."""
    boundaries, start = offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(boundaries, boundaries[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    if not len(starts):
        return []
    starts, ends = np.sort(starts), np.sort(ends)
    has_gap = starts[1:] > ends[:-1]
    return list(
        zip(
            starts[np.append(True, has_gap)].tolist(),
            ends[np.append(has_gap, True)].tolist(),
        )
    )


def complement_slices(spans: Iterable[tuple[int, int]]) -> Iterator[slice]:
    """Yield the slices before, between and after the given sorted spans."""
    position = 0
    for start, end in spans:
        yield slice(position, start)
        position = end
    yield slice(position, None)


def to_list_array(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat `values` and per-list `counts`."""
    return pa.ListArray.from_arrays(pa.array(offsets(counts), pa.int32()), values)
