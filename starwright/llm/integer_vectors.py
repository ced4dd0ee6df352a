"""Quantization and exact arithmetic for 64-bit integer vectors of any magnitude."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from starwright.functions.cells import is_finite

# Scores that overflow 64 bits are clamped to plus or minus this value, so they still sort past all others.
SCORE_LIMIT = 2**63 - 1
# Integer sums below this value are exact in double precision.
MAX_EXACT_DOUBLE = 2.0**52


def quantize(vector: Column, scale: int) -> Column:
    """Map each component to ``floor(scale * x)``, or to null if it is null or not finite.

    Finite components are never dropped: an error is raised if the result overflows 64 bits.
    """

    def quantize_component(component: Column) -> Column:
        scaled = scale * component.cast("double")
        overflow_error = F.raise_error(
            f"a vector component times {scale} does not fit 64 bits"
        )
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled)).when(
            is_finite(component), overflow_error
        )

    return F.transform(vector, quantize_component)


def has_no_nulls(vector: Column) -> Column:
    """Return whether the vector has no null components, or null if the vector itself is null."""
    return F.forall(vector, F.isnotnull)


def check_score_overflow(score: Column) -> Column:
    """Return the score unchanged, raising an error if :func:`inner_products` clamped it."""
    return F.when(F.abs(score) < SCORE_LIMIT, score).otherwise(
        F.raise_error("a score does not fit 64 bits")
    )


def compute_l2_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row."""
    values = vectors.astype(float, copy=False)
    return np.sqrt(np.einsum("ij,ij->i", values, values))


def smallest_int_dtype(min_value: int, max_value: int) -> np.dtype:
    """Return the smallest signed integer dtype that can represent both values."""
    return np.min_scalar_type(min(min_value, -max_value - 1, -1))


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact pairwise inner products of the rows of ``left`` and ``right``, clamped to ``SCORE_LIMIT``.

    Falls back to arbitrary-precision integers only for pairs whose norms are large enough that double
    precision might round the product.
    """
    products = left.astype(float) @ right.astype(float).T
    left_norms = compute_l2_norms(left)
    right_norms = compute_l2_norms(right)
    if left_norms.max(initial=0) * right_norms.max(initial=0) < MAX_EXACT_DOUBLE:
        return products.astype(np.int64)
    may_round = np.outer(left_norms, right_norms) >= MAX_EXACT_DOUBLE
    scores = np.where(may_round, 0, products).astype(np.int64)
    for row in np.flatnonzero(may_round.any(axis=1)):
        exact_products = right[may_round[row]].astype(object) @ left[row].astype(object)
        scores[row, may_round[row]] = np.clip(exact_products, -SCORE_LIMIT, SCORE_LIMIT)
    return scores
