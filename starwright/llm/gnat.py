"""A geometric near-neighbour access tree (Brin, 1995) for top-k inner product search within score ranges.

Rows are projected onto a sphere by adding one coordinate. A row's inner product with a query then
decreases as the angle between them grows, so a score range maps to an annulus around the query. Each
split node assigns rows to their nearest split point and records the min and max angle from every split
point to every subtree. By the triangle inequality, these bound the angles from a query to a subtree,
which is pruned if the bounds do not overlap the annulus. Angles are used only for pruning, with a
rounding tolerance; leaves are scored with exact integer arithmetic.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

from starwright.llm.integer_vectors import (
    SCORE_LIMIT,
    inner_products,
    compute_l2_norms,
    smallest_int_dtype,
)

ARITY = 16
LEAF_ROWS = 512
CANDIDATES_PER_SPLIT = 3
NO_SCORE = -SCORE_LIMIT - 1

_ANGLE_TOLERANCE = 1e-5
# Smaller than any real cosine difference. Spreads tied rows, such as duplicates, across their split points.
_JITTER = 1e-12


def project_to_sphere(vectors: np.ndarray, radius: float) -> np.ndarray:
    """Map rows with norm at most ``radius`` to unit vectors with one extra coordinate."""
    scaled = vectors / radius
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))]
    )


def cosines_to_angles(cosines: np.ndarray) -> np.ndarray:
    """Convert cosines to angles, clipping values outside [-1, 1]."""
    return np.arccos(np.clip(cosines, -1, 1))


def sample_farthest_points(candidates: np.ndarray, count: int) -> np.ndarray:
    """Greedily select ``count`` points, each as far as possible from those already selected."""
    selected = []
    max_similarity = np.full(len(candidates), -np.inf)
    for _ in range(count):
        selected.append(candidates[max_similarity.argmin()])
        max_similarity = np.maximum(max_similarity, candidates @ selected[-1])
    return np.array(selected)


@dataclass(frozen=True)
class LabelledVectors:
    """Integer vectors with their ids and label codes."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    def take(self, indices: np.ndarray) -> LabelledVectors:
        """Return the rows at ``indices``."""
        return LabelledVectors(
            self.ids[indices], self.labels[indices], self.vectors[indices]
        )


@dataclass(frozen=True)
class ScoreRanges:
    """Inclusive score ranges, each for one of the ``anchors``. An end at the score limit is unbounded."""

    anchors: LabelledVectors
    anchor: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray


@dataclass(frozen=True)
class SplitNode:
    """An internal node: split points and the ``nearest`` and ``farthest`` angle from each to each subtree."""

    splits: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray
    children: list[SplitNode | LabelledVectors] = field(default_factory=list)

    def subtrees(
        self, ranges: ScoreRanges, active: np.ndarray, radius: float, best_only: bool
    ) -> np.ndarray:
        """Return a mask of the subtrees that may overlap the annulus of each range indexed by ``active``.

        ``best_only`` keeps only the subtree whose split point is closest to the annulus's inner edge.
        """
        anchor_indices, inverse = np.unique(ranges.anchor[active], return_inverse=True)
        vectors = ranges.anchors.vectors[anchor_indices]
        norms = np.maximum(compute_l2_norms(vectors), 1)
        split_angles = cosines_to_angles(
            vectors / norms[:, None] @ self.splits[:, :-1].T
        )
        min_angles = np.zeros_like(split_angles)
        max_angles = np.full_like(split_angles, np.pi)
        for angle, nearest, farthest in zip(
            split_angles.T[:, :, None], self.nearest, self.farthest
        ):
            min_angles = np.maximum(
                min_angles, np.maximum(nearest - angle, angle - farthest)
            )
            max_angles = np.minimum(
                max_angles, np.minimum(angle + farthest, 2 * np.pi - angle - nearest)
            )
        highest = np.where(
            ranges.highest[active] < SCORE_LIMIT, ranges.highest[active], np.inf
        )
        lowest = np.where(
            ranges.lowest[active] > -SCORE_LIMIT, ranges.lowest[active], -np.inf
        )
        inner, outer = (
            cosines_to_angles(scores / (norms[inverse] * radius))[:, None]
            for scores in (highest, lowest)
        )
        overlaps = (min_angles[inverse] <= outer + _ANGLE_TOLERANCE) & (
            max_angles[inverse] >= inner - _ANGLE_TOLERANCE
        )
        if best_only:
            best_child = np.where(
                overlaps, np.abs(split_angles[inverse] - inner), np.inf
            ).argmin(axis=1)
            overlaps &= best_child[:, None] == np.arange(len(self.splits))
        return overlaps


@dataclass(frozen=True)
class Gnat:
    """A GNAT index over one shard's rows, all of which have norm at most ``radius``."""

    root: SplitNode | LabelledVectors
    radius: float

    @classmethod
    def build(
        cls, rows: LabelledVectors, leaf_rows: int = LEAF_ROWS, arity: int = ARITY
    ) -> Gnat:
        """Build the tree, splitting recursively until every leaf has at most ``leaf_rows`` rows."""
        radius = compute_l2_norms(rows.vectors).max(initial=1)
        rng = np.random.default_rng(0)
        compact_dtype = smallest_int_dtype(
            int(rows.vectors.min(initial=0)), int(rows.vectors.max(initial=0))
        )
        rows = LabelledVectors(
            rows.ids, rows.labels, rows.vectors.astype(compact_dtype)
        )
        points = project_to_sphere(rows.vectors, radius)

        def build_node(indices: np.ndarray) -> SplitNode | LabelledVectors:
            if len(indices) <= leaf_rows:
                return rows.take(indices)
            num_splits = min(arity, 2 * len(indices) // leaf_rows + 1)
            splits = sample_farthest_points(
                points[rng.choice(indices, CANDIDATES_PER_SPLIT * num_splits)],
                num_splits,
            )
            cosines = points[indices] @ splits.T
            assignments = (cosines + _JITTER * rng.random(cosines.shape)).argmax(axis=1)
            split_angles = cosines_to_angles(cosines)
            child_masks = [assignments == i for i in range(num_splits)]
            nearest = np.column_stack(
                [split_angles[mask].min(axis=0, initial=np.inf) for mask in child_masks]
            )
            farthest = np.column_stack(
                [
                    split_angles[mask].max(axis=0, initial=-np.inf)
                    for mask in child_masks
                ]
            )
            return SplitNode(
                splits,
                nearest,
                farthest,
                [build_node(indices[mask]) for mask in child_masks],
            )

        return cls(build_node(np.arange(len(points))), radius)

    def best(
        self, ranges: ScoreRanges, k: int, same_label: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` rows in each range, padded with ``NO_SCORE``.

        Ties go to the smaller id. A row is eligible if its id differs from the anchor's and its label
        matches or differs from the anchor's, depending on ``same_label``. Once a range has ``k`` rows,
        its lower bound rises to the k-th score, which narrows its annulus. A greedy descent to the most
        promising leaf tightens most ranges this way before the full search.
        """
        ranges = ScoreRanges(
            ranges.anchors, ranges.anchor, ranges.lowest.copy(), ranges.highest
        )
        for best_only in (True, False):
            ids, scores = np.full((2, len(ranges.anchor), k), NO_SCORE)
            stack = [(self.root, np.arange(len(ranges.anchor)))]
            while stack:
                node, active = stack.pop()
                if isinstance(node, LabelledVectors):
                    _score_leaf(node, ranges, active, same_label, ids, scores)
                    continue
                overlaps = node.subtrees(ranges, active, self.radius, best_only).T
                stack += [
                    (child, active[mask])
                    for child, mask in zip(node.children, overlaps)
                    if mask.any()
                ]
        return ids, scores


def _score_leaf(
    leaf: LabelledVectors,
    ranges: ScoreRanges,
    active: np.ndarray,
    same_label: bool,
    ids: np.ndarray,
    scores: np.ndarray,
) -> None:
    """Merge the leaf's rows into the top-k ``ids`` and ``scores`` of the ``active`` ranges, in place."""
    anchor_indices, inverse = np.unique(ranges.anchor[active], return_inverse=True)
    anchors = ranges.anchors.take(anchor_indices)
    k = scores.shape[1]
    is_eligible = ((anchors.labels[:, None] == leaf.labels) == same_label) & (
        anchors.ids[:, None] != leaf.ids
    )
    products = np.where(
        is_eligible, inner_products(anchors.vectors, leaf.vectors), NO_SCORE
    )[inverse]
    in_range = (products >= ranges.lowest[active, None]) & (
        products <= ranges.highest[active, None]
    )
    active_idx, row_idx = np.nonzero(in_range)
    range_idx = active[active_idx]
    candidate_scores = products[active_idx, row_idx]
    candidate_ids = leaf.ids[row_idx]
    is_better = (candidate_scores > scores[range_idx, -1]) | (
        candidate_ids < ids[range_idx, -1]
    )
    updated = np.unique(range_idx[is_better])
    range_idx = np.concatenate([np.repeat(updated, k), range_idx[is_better]])
    candidate_scores = np.concatenate(
        [scores[updated].ravel(), candidate_scores[is_better]]
    )
    candidate_ids = np.concatenate([ids[updated].ravel(), candidate_ids[is_better]])
    order = np.lexsort((candidate_ids, ~candidate_scores, range_idx))
    top_k = order[np.searchsorted(range_idx[order], updated)[:, None] + np.arange(k)]
    ids[updated], scores[updated] = candidate_ids[top_k], candidate_scores[top_k]
    ranges.lowest[updated] = np.maximum(ranges.lowest[updated], scores[updated, -1])
