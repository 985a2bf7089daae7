"""Best-fit-decreasing bin packing within a single task."""

from collections import defaultdict

import numpy as np


class CapacitySegmentTree:
    """Segment tree that indexes open bins by remaining capacity. Each node stores the maximum of its subtree.

    See Ding et al., "Fewer truncations improve language modeling" (2024). A lookup takes O(log capacity) time,
    regardless of the number of bins.
    """

    def __init__(self, capacity: int):
        self._first_leaf = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._first_leaf)
        self._bins = defaultdict(list)

    def _set(self, remaining: int, value: int) -> None:
        tree = self._largest
        node = self._first_leaf + remaining
        while node and tree[node] != value:
            tree[node] = value
            value = max(value, tree[node ^ 1])
            node >>= 1

    def offer(self, bin_id: int, remaining: int) -> None:
        """Insert a bin with the given remaining capacity. Full bins are ignored."""
        if remaining:
            self._bins[remaining].append(bin_id)
            self._set(remaining, remaining)

    def take(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for a positive ``size``. Return its id and remaining capacity, or None if none fits."""
        tree, node = self._largest, 1
        if tree[node] < size:
            return None
        while node < self._first_leaf:
            node = 2 * node + (tree[2 * node] < size)
        remaining = tree[node]
        bin_id = self._bins[remaining].pop()
        if not self._bins[remaining]:
            self._set(remaining, 0)
        return bin_id, remaining


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items of size 1 to ``capacity`` and return each item's bin id and offset. Ties keep their input order."""
    open_bins = CapacitySegmentTree(capacity)
    n_bins = 0
    bin_ids, offsets = np.zeros((2, len(sizes)), np.int64)
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        bin_id, remaining = open_bins.take(size) or (n_bins, capacity)
        n_bins = max(n_bins, bin_id + 1)
        bin_ids[item], offsets[item] = bin_id, capacity - remaining
        open_bins.offer(bin_id, remaining - size)
    return bin_ids, offsets
