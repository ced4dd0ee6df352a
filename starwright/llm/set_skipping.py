"""Exact Jaccard self-join with set-relation skipping, for sets that fit in a single task.

Based on Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity Join"
(VLDB 2017). Posting lists are split into blocks of equal set size and sorted by position, so one failed
position filter skips the rest of a block. A set that is highly similar to an already processed set never
probes the index: its overlaps are derived from that set's overlaps and the few tokens in which they differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, cached_property, partial

import numpy as np

from starwright.llm.tasks import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    ranges,
    run_offsets,
)

# Maximum Jaccard distance, in percent, at which a set's matches are derived from another set's.
DERIVE_PERCENT = 20


class SetCollection:
    """A collection of token sets with the given ``sizes``.

    ``tokens`` concatenates the sets' tokens and must include every token that occurs in more than one set.
    """

    def __init__(
        self, sizes: np.ndarray, tokens: np.ndarray, offsets: np.ndarray
    ) -> None:
        _, token_ids, counts = np.unique(
            tokens, return_inverse=True, return_counts=True
        )
        frequency_rank = np.argsort(np.argsort(counts, kind="stable"))
        is_shared = counts[token_ids] > 1
        set_ids = offsets_to_parent_indices(offsets)[is_shared]
        token_ids = frequency_rank[token_ids[is_shared]]
        rarest_first = np.lexsort((token_ids, set_ids))
        self.sizes = sizes
        self.holder = set_ids[rarest_first]
        self.tokens = token_ids[rarest_first]
        self.offsets = lengths_to_offsets(np.bincount(set_ids, minlength=len(sizes)))
        # Tokens unique to a set sort first, so shared tokens occupy the set's last positions.
        self.positions = (
            np.arange(len(token_ids)) + (sizes - self.offsets[1:])[self.holder]
        )
        self._holders_by_token = self.holder[np.argsort(self.tokens, kind="stable")]
        self._token_offsets = lengths_to_offsets(
            np.bincount(token_ids, minlength=len(counts))
        )

    def span(self, member: int) -> slice:
        """Return the slice of ``tokens`` and ``positions`` that holds a set's shared tokens."""
        return slice(self.offsets[member], self.offsets[member + 1])

    def overlaps(self, member: int, others: np.ndarray) -> np.ndarray:
        """Return the intersection size of set ``member`` with each set in ``others``."""
        if self._bitmaps is not None:
            return np.bitwise_count(self._bitmaps[others] & self._bitmaps[member]).sum(
                axis=1, dtype=np.int64
            )
        starts = self.offsets[others]
        ends = self.offsets[others + 1]
        hits = np.isin(
            self.tokens[ranges(starts, ends)],
            self.tokens[self.span(member)],
            kind="table",
        )
        return np.diff(lengths_to_offsets(hits)[lengths_to_offsets(ends - starts)])

    def overlap_changes(self, source: int, target: int) -> np.ndarray:
        """Return each set's overlap with ``target`` minus its overlap with ``source``."""
        old = self.tokens[self.span(source)]
        new = self.tokens[self.span(target)]
        added, removed = (
            np.setdiff1d(a, b, assume_unique=True) for a, b in ((new, old), (old, new))
        )
        return self._holdings(added) - self._holdings(removed)

    def reaches(
        self, member: int, others: np.ndarray, overlaps: np.ndarray, threshold_pct: int
    ) -> np.ndarray:
        """Return a mask of ``others`` whose Jaccard similarity to ``member`` is at least ``threshold_pct``."""
        return 100 * overlaps >= threshold_pct * (
            self.sizes[member] + self.sizes[others] - overlaps
        )

    @cached_property
    def _bitmaps(self) -> np.ndarray | None:
        """Per-set bitmaps of shared tokens, or None if the token lists are more compact."""
        bits = self.tokens - self.tokens.min(initial=len(self._token_offsets))
        num_words = int(bits.max(initial=0)) // 64 + 1
        if num_words > 1 and num_words * len(self.sizes) > len(bits):
            return None
        bitmaps = np.zeros((len(self.sizes), num_words), np.uint64)
        np.add.at(
            bitmaps.ravel(),
            self.holder * num_words + bits // 64,
            np.uint64(1) << (bits % 64).astype(np.uint64),
        )
        return bitmaps

    def _holdings(self, tokens: np.ndarray) -> np.ndarray:
        entries = ranges(self._token_offsets[tokens], self._token_offsets[tokens + 1])
        return np.bincount(self._holders_by_token[entries], minlength=len(self.sizes))


class SkippingIndex:
    """Inverted index of set prefixes for one threshold, sorted by token, set size and position."""

    def __init__(self, sets: SetCollection, threshold_pct: int) -> None:
        self._sets, self._percent = sets, threshold_pct
        self._stride = int(sets.sizes.max()) + 1
        sizes = sets.sizes[sets.holder]
        self._in_prefix = 100 * (sizes - sets.positions) >= threshold_pct * sizes
        block_keys = (sets.tokens * self._stride + sizes)[self._in_prefix]
        positions = sets.positions[self._in_prefix]
        order = np.lexsort((positions, block_keys))
        self._block_offsets = run_offsets(block_keys[order])
        self._block_keys = block_keys[order][self._block_offsets[:-1]]
        self._entry_keys = (
            offsets_to_parent_indices(self._block_offsets) * self._stride
            + positions[order]
        )
        self._entry_sets = sets.holder[self._in_prefix][order]

    def candidates(self, member: int) -> np.ndarray:
        """Return the other sets that pass the length, prefix and position filters for ``member``."""
        sets = self._sets
        threshold_pct = self._percent
        stride = self._stride
        size, span = sets.sizes[member], sets.span(member)
        tokens, positions = (
            values[span][self._in_prefix[span]]
            for values in (sets.tokens, sets.positions)
        )
        min_size = -(-threshold_pct * size // 100)
        max_size = min(100 * size // threshold_pct, stride - 1)
        starts = np.searchsorted(self._block_keys, tokens * stride + min_size)
        ends = np.searchsorted(self._block_keys, tokens * stride + max_size, "right")
        blocks = ranges(starts, ends)
        block_set_sizes = self._block_keys[blocks] % stride
        min_overlap = -(
            -threshold_pct * (size + block_set_sizes) // (100 + threshold_pct)
        )
        can_match = size - np.repeat(positions, ends - starts) >= min_overlap
        blocks = blocks[can_match]
        max_positions = (block_set_sizes - min_overlap)[can_match]
        skip_from = np.searchsorted(
            self._entry_keys, blocks * stride + max_positions, "right"
        )
        is_candidate = np.zeros(len(sets.sizes), bool)
        is_candidate[
            self._entry_sets[ranges(self._block_offsets[blocks], skip_from)]
        ] = True
        is_candidate[member] = False
        return np.flatnonzero(is_candidate)


def find_similar_sets(
    sets: SetCollection, threshold_pct: int, skip_markers: SetCollection | None = None
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(set, matches)`` for Jaccard similarity of at least ``threshold_pct``, each pair only once.

    Pairs that share a marker in ``skip_markers`` are verified elsewhere and may be omitted.
    A set with several very close matches probes the index again at a lower threshold. By the triangle
    inequality for Jaccard distance, the resulting candidates include every match of those close sets.
    """
    slack = min(DERIVE_PERCENT, threshold_pct - 1)
    get_index = cache(partial(SkippingIndex, sets))
    is_pending = np.ones(len(sets.sizes), bool)
    for probe in filter(is_pending.item, range(len(sets.sizes) - 1)):
        is_pending[probe] = False
        candidates = get_index(threshold_pct).candidates(probe)
        candidates = candidates[is_pending[candidates]]
        if skip_markers is not None:
            candidates = candidates[skip_markers.overlaps(probe, candidates) == 0]
        overlaps = sets.overlaps(probe, candidates)
        yield probe, candidates[
            sets.reaches(probe, candidates, overlaps, threshold_pct)
        ]

        close_matches = candidates[
            sets.reaches(probe, candidates, overlaps, 100 - slack)
        ]
        if len(close_matches) < 2:
            continue
        extra = np.setdiff1d(
            get_index(threshold_pct - slack).candidates(probe),
            candidates,
            assume_unique=True,
        )
        extra = extra[is_pending[extra]]
        candidates = np.append(candidates, extra)
        overlaps = np.append(overlaps, sets.overlaps(probe, extra))
        for member in close_matches:
            is_pending[member] = False
            derived_overlaps = (
                overlaps + sets.overlap_changes(probe, member)[candidates]
            )
            yield member, candidates[
                sets.reaches(member, candidates, derived_overlaps, threshold_pct)
                & is_pending[candidates]
            ]


def find_component_roots(
    sets: SetCollection, threshold_pct: int, skip_markers: SetCollection | None = None
) -> np.ndarray:
    """Return the lowest index in each set's connected component, using :func:`find_similar_sets` for edges."""
    roots = np.arange(len(sets.sizes))
    for member, matches in find_similar_sets(sets, threshold_pct, skip_markers):
        if (roots[matches] != roots[member]).any():
            roots_to_merge = np.append(roots[matches], roots[member])
            roots[np.isin(roots, roots_to_merge, kind="table")] = roots_to_merge.min()
    return roots
