"""Front coding and k-way merging of sorted string runs.

The merge tracks longest common prefix (LCP) lengths to avoid comparing a known prefix twice.
"""

from collections.abc import Iterator, Sequence

import numpy as np

_EXHAUSTED = (-1, b"")


def common_prefix_lengths(strings: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the LCP length of each row of a padded byte matrix with the previous row."""
    mismatches = np.ones((len(strings), strings.shape[1] + 1), bool)
    mismatches[1:, :-1] = strings[1:] != strings[:-1]
    return np.minimum(
        mismatches.argmax(axis=1), np.minimum(lengths, np.roll(lengths, 1))
    )


def front_code(strings: np.ndarray, lengths: np.ndarray) -> bytes:
    """Encode sorted strings of under 256 bytes as LCP lengths, suffix lengths and suffix bytes."""
    lcps = common_prefix_lengths(strings, lengths).astype(np.uint8)
    columns = np.arange(strings.shape[1], dtype=np.uint8)
    suffixes = strings[(columns >= lcps[:, None]) & (columns < lengths[:, None])]
    return (
        lcps.tobytes()
        + (lengths - lcps).astype(np.uint8).tobytes()
        + suffixes.tobytes()
    )


def front_decode(coded: bytes, count: int) -> Iterator[tuple[int, bytes]]:
    """Decode `count` front-coded strings, yielding `(LCP with the previous string, string)`."""
    string, position = b"", 2 * count
    for lcp, suffix_length in zip(coded[:count], coded[count:position]):
        string = string[:lcp] + coded[position : position + suffix_length]
        position += suffix_length
        yield lcp, string


def merge_runs(
    runs: Sequence[Iterator[tuple[int, bytes]]],
) -> Iterator[tuple[int, int]]:
    """Merge decoded runs, yielding `(run index, LCP with the previous string)` in sorted order.

    Each loser tree node stores a run and the LCP of its head with the head that beat it. Along the
    path of the latest output, all these LCPs are relative to that output. Of two heads, the one
    with the longer LCP is therefore smaller, with no byte comparison needed. If the LCPs are equal,
    the comparison starts after the common prefix.
    """
    num_runs = len(runs)
    heads = [b""] * num_runs
    losers, lcps = [-1] * num_runs, [0] * num_runs

    def advance(run: int) -> tuple[int, int]:
        """Read a run's next string, replay its path to the root, and return `(winner, lcp)`."""
        lcp, heads[run] = next(runs[run], _EXHAUSTED)
        node = (num_runs + run) >> 1
        while node:
            opponent, opponent_lcp = losers[node], lcps[node]
            if opponent < 0:
                losers[node], lcps[node] = run, lcp
                break
            if opponent_lcp > lcp:
                losers[node], lcps[node], run, lcp = run, lcp, opponent, opponent_lcp
            elif opponent_lcp == lcp >= 0:
                lcps[node], opponent_wins = _compare_from(
                    lcp, heads[opponent], heads[run]
                )
                if opponent_wins:
                    losers[node], run = run, opponent
            node >>= 1
        return run, lcp

    winner, lcp = 0, -1
    for run in range(num_runs):
        winner, lcp = advance(run)
    while lcp >= 0:
        yield winner, lcp
        winner, lcp = advance(winner)


def _compare_from(position: int, first: bytes, second: bytes) -> tuple[int, bool]:
    """Return `(LCP length, first < second)` for strings known to match before `position`."""
    for a, b in zip(first[position:], second[position:]):
        if a != b:
            return position, a < b
        position += 1
    return position, len(first) < len(second)
