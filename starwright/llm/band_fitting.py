"""Fit compression-ratio bands to a corpus whose language or genre compresses differently from typical prose.

Ratios are computed for whole texts and for their chunks, as they are during filtering, and binned in a
histogram by length, rounded to the nearest power of two. The bounds for each length are Tukey fences around
its quartiles, which are robust to outliers that make up less than 25% of the samples on either side.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions.cells import column
from starwright.llm.compression_bands import (
    Band,
    CompressionBands,
    compute_compression_ratios,
)
from starwright.llm.tasks import byte_view, list_array, map_column, lengths_to_offsets

RATIO_BINS = 512
# Tukey's fences for "far out" outliers lie three interquartile ranges beyond the quartiles.
FENCE_MULTIPLIER = 3.0
MIN_SPREAD = 0.02
MIN_SAMPLE_COUNT = 30

# One bin per (power-of-two length, ratio step), so the histogram size is independent of the corpus size.
_HISTOGRAM_SHAPE = (32, RATIO_BINS + 1)


def fit_bands(
    docs: DataFrame,
    default: CompressionBands = CompressionBands(),
    fence: float = FENCE_MULTIPLIER,
    least_count: int = MIN_SAMPLE_COUNT,
    text_col: str = "text",
) -> CompressionBands:
    """Return a copy of ``default`` with its bounds fitted to all texts in ``docs``, without truncation.

    A band is fitted for each length with at least ``least_count`` samples; lengths outside the fitted range
    keep their default bands. The interquartile range is floored at ``MIN_SPREAD``. Duplicate texts count
    once, so a frequently repeated page cannot skew the bounds. Null and empty texts and other columns are
    ignored, and empty input returns ``default``.
    """
    if fence < 0 or least_count < 1:
        raise ValueError(
            "the fence may not be negative, and a band needs at least one measurement"
        )
    counts_by_length = enumerate(compute_ratio_histogram(docs, default, text_col))
    fitted = [
        _fit_tukey_band(2**power, counts, fence)
        for power, counts in counts_by_length
        if counts.sum() >= least_count
    ]
    if not fitted:
        return default
    fallback_bands = [
        band
        for band in default.bands
        if not fitted[0].size <= band.size <= fitted[-1].size
    ]
    return replace(default, bands=tuple(sorted(fitted + fallback_bands)))


def compute_ratio_histogram(
    docs: DataFrame, bands: CompressionBands, text_col: str = "text"
) -> np.ndarray:
    """Return a 2-D histogram of distinct texts and their chunks, by log2 length and compression ratio.

    Only each text's fingerprint and bin indices are shuffled, after deduplication within each task.
    """
    texts = docs.select(
        F.xxhash64(column(text_col)).alias("fingerprint"),
        column(text_col).alias("text"),
    )
    binned_df = map_column(
        texts,
        "text",
        partial(_compute_text_bins, bands),
        "cells array<int>",
        ["fingerprint"],
    )
    bin_counts = (
        binned_df.distinct()
        .select(F.explode("cells").alias("cell"))
        .groupBy("cell")
        .count()
        .toArrow()
    )
    histogram = np.zeros(_HISTOGRAM_SHAPE, np.int64)
    histogram.flat[bin_counts["cell"].to_numpy()] = bin_counts["count"].to_numpy()
    return histogram


def _compute_text_bins(bands: CompressionBands, texts: pa.Array) -> Sequence:
    """Return the bin indices of each text's chunks, plus that of the whole text if it has multiple chunks."""
    data, offsets = byte_view(texts)
    chunk_text_indices, chunk_offsets = bands.chunks(offsets)
    long_text_indices = np.flatnonzero(np.diff(offsets) > bands.chunk_bytes)
    bins = np.r_[
        _compute_bin_indices(data, chunk_offsets),
        _compute_bin_indices(data, offsets)[long_text_indices],
    ]
    text_indices = np.r_[chunk_text_indices, long_text_indices]
    counts = np.bincount(text_indices, minlength=len(texts))
    return (
        list_array(
            bins[np.argsort(text_indices, kind="stable")], lengths_to_offsets(counts)
        ),
    )


def _compute_bin_indices(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    log_lengths = np.log2(np.maximum(np.diff(offsets), 1))
    scaled_ratios = compute_compression_ratios(data, offsets) * RATIO_BINS
    return np.ravel_multi_index(
        np.rint([log_lengths, scaled_ratios]).astype(int), _HISTOGRAM_SHAPE, mode="clip"
    )


def _fit_tukey_band(size: int, counts: np.ndarray, fence: float) -> Band:
    q1, q3 = (
        np.searchsorted(counts.cumsum(), counts.sum() * np.array([0.25, 0.75]))
        / RATIO_BINS
    )
    margin = fence * max(q3 - q1, MIN_SPREAD)
    return Band(size, float(max(q1 - margin, 0)), float(q3 + margin))
