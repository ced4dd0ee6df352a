"""Word-level suffix trees, truncated at a fixed depth and partitioned by variable-length prefixes.

A suffix is encoded as the fingerprints of its first 1, 2, 4, 8, ... words, followed by that of its
full window, so a leaf takes 28 bytes instead of 35 words. The tree branches at those depths. Two
different windows share a node at window depth only if their 64-bit fingerprints collide along with
the 32-bit fingerprints of all their differing prefixes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from starwright.llm.tasks import isin_sorted, run_offsets
from starwright.llm.words import Words, combine_hashes


def get_branch_depths(window: int) -> list[int]:
    """Return the depths, in words, at which suffixes are compared: powers of two, then ``window``."""
    return [
        2**exponent
        for exponent in range(window.bit_length() - 1)
        if 2 ** (exponent + 1) <= window
    ] + [window]


def compute_prefix_fingerprints(
    words: Words, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start word index and prefix fingerprints of each suffix of at least ``window`` words.

    The fingerprint array has one row per depth in :func:`get_branch_depths`.
    """
    starts = words.window_starts(window)
    fingerprints = words.fingerprints()
    prefix_length = 1
    prefixes = []
    for depth in get_branch_depths(window):
        while prefix_length < depth:
            shift = min(prefix_length, depth - prefix_length)
            fingerprints = combine_hashes(fingerprints, np.roll(fingerprints, -shift))
            prefix_length += shift
        prefixes.append(fingerprints[starts])
    return starts, np.stack(prefixes)


def compute_leaf_labels(prefixes: np.ndarray) -> np.ndarray:
    """Return a row of 32-bit symbols per suffix: one per intermediate depth and two for the full window."""
    return np.vstack([prefixes, prefixes[-1] >> np.uint64(32)]).astype(np.uint32).T


@dataclass(frozen=True)
class PrefixPartitioner:
    """Partition suffixes by their shortest infrequent prefix.

    ``groups`` is the number of partitions, and ``frequent`` holds the sorted fingerprints of the
    prefixes that would overload one. All suffixes that share an infrequent prefix, and therefore
    the whole subtree under it, go to the same partition.
    """

    groups: int
    frequent: np.ndarray

    def route(self, prefixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's partition id and whether its full window is frequent.

        A frequent window is known to repeat, so its leaves need not be co-located and can go to any partition.
        """
        partition_keys = prefixes[0].copy()
        frequent_indices = np.flatnonzero(isin_sorted(partition_keys, self.frequent))
        for longer_prefixes in prefixes[1:]:
            partition_keys[frequent_indices] = longer_prefixes[frequent_indices]
            frequent_indices = frequent_indices[
                isin_sorted(partition_keys[frequent_indices], self.frequent)
            ]
        is_repeated = np.zeros(len(partition_keys), bool)
        is_repeated[frequent_indices] = True
        return (partition_keys % np.uint64(self.groups)).astype(np.int64), is_repeated


class Subtrees:
    """The subtrees of one partition, stored as ordered leaves and the branch depths between adjacent ones.

    An internal node is a maximal range of leaves containing no branch shallower than the node itself.
    """

    def __init__(self, labels: np.ndarray, depths: Sequence[int]) -> None:
        self.leaves = np.arange(len(labels))
        self.fork_depths = np.zeros(max(len(labels) - 1, 0), np.int32)
        # At each level, sort the leaves of every node that still has several by their next symbol.
        active = np.arange(len(labels))
        node_ids = np.zeros(len(labels), np.uint64)
        for symbols, depth in zip(labels.T, [*depths[:-1], 0, depths[-1]], strict=True):
            paths = node_ids << np.uint64(32) | symbols[self.leaves[active]]
            order = np.argsort(paths)
            self.leaves[active], paths = self.leaves[active[order]], paths[order]
            if depth:
                self.fork_depths[active[:-1][paths[1:] == paths[:-1]]] = depth
            sizes = np.diff(run_offsets(paths))
            has_siblings = np.repeat(sizes > 1, sizes)
            active = active[has_siblings]
            node_ids = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)[
                has_siblings
            ]

    def deep_nodes(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``[start, end)`` range in :attr:`leaves` of each topmost internal node at least ``depth`` deep."""
        is_deep = np.concatenate([[False], self.fork_depths >= depth, [False]])
        boundaries = np.flatnonzero(is_deep[1:] != is_deep[:-1])
        return boundaries[::2], boundaries[1::2] + 1
