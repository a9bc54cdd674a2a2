"""Best-fit-decreasing bin packing, using a balanced search tree keyed by each bin's free space."""

import random

import numpy as np


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int, max_bins: int | None = None
) -> np.ndarray:
    """Return each item's bin ID, placing items largest first into the tightest bin that fits.

    An item that fits in no bin opens a new one, even if it exceeds `capacity` by itself. Once
    `max_bins` are open, it overfills the least-loaded bin instead. Ties keep their input order.
    """
    treap, num_bins = FreeSpaceTreap(), 0
    assignments = np.empty(len(sizes), np.int64)
    order = np.argsort(-sizes, kind="stable")
    for item_index, size in zip(order.tolist(), sizes[order].tolist()):
        entry = treap.take_tightest(size)
        if entry is None and num_bins == max_bins:
            entry = treap.take_tightest(treap.largest_room())
        elif entry is None:
            entry = (capacity, num_bins)
            num_bins = num_bins + 1
        free_space, bin_id = entry
        assignments[item_index] = bin_id
        if max_bins or free_space > size:
            treap.add(free_space - size, bin_id)
    return assignments


def min_bin_capacity(sizes: np.ndarray, num_bins: int) -> int:
    """Return a lower bound on capacity for `num_bins` bins, giving oversized items a bin each."""
    total = int(sizes.sum())
    for size in np.sort(sizes)[::-1][: num_bins - 1].tolist():
        if size * num_bins <= total:
            break
        total, num_bins = total - size, num_bins - 1
    return -(-total // num_bins)


class FreeSpaceTreap:
    """A treap keyed by `(free_space, bin_id)`. Random priorities keep its depth logarithmic."""

    def __init__(self):
        self._root: _TreapNode | None = None
        self._random = random.Random(0)

    def add(self, free_space: int, bin_id: int) -> None:
        """Insert a bin with its remaining free space."""
        left, right = _split(self._root, (free_space, bin_id))
        self._root = _merge_treaps(
            _merge_treaps(
                left, _TreapNode((free_space, bin_id), self._random.random())
            ),
            right,
        )

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least free space that fits `size`, or None."""
        best = best_parent = parent = None
        node = self._root
        while node:
            fits = node.key[0] >= size
            if fits:
                best, best_parent = node, parent
            parent = node
            node = node.left if fits else node.right
        if best is None:
            return None

        merged_children = _merge_treaps(best.left, best.right)
        if best_parent is None:
            self._root = merged_children
        elif best_parent.left is best:
            best_parent.left = merged_children
        else:
            best_parent.right = merged_children
        return best.key

    def largest_room(self) -> int:
        """Return the maximum free space in any bin."""
        node = self._root
        while node.right:
            node = node.right
        return node.key[0]


class _TreapNode:
    __slots__ = ("key", "left", "priority", "right")

    def __init__(self, key: tuple[int, int], priority: float):
        self.key, self.priority = key, priority
        self.left = self.right = None


def _split(
    node: _TreapNode | None, key: tuple[int, int]
) -> tuple[_TreapNode | None, _TreapNode | None]:
    """Split a treap in two: keys less than `key`, and keys greater than or equal to it."""
    if node is None:
        return None, None
    if node.key < key:
        node.right, right = _split(node.right, key)
        return node, right
    left, node.left = _split(node.left, key)
    return left, node


def _merge_treaps(
    left: _TreapNode | None, right: _TreapNode | None
) -> _TreapNode | None:
    """Merge two treaps. Every key in `left` must be less than every key in `right`."""
    if left is None or right is None:
        return left or right
    if left.priority > right.priority:
        left.right = _merge_treaps(left.right, right)
        return left
    right.left = _merge_treaps(left, right.left)
    return right
