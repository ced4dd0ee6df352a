"""Quality filters that reject text whose zstandard compression ratio is too low or too high.

Repetitive text compresses much better than prose, and encoded or random data much worse. The ratio for
prose depends on its length, so the thresholds do too. Each document is measured as a whole, to detect
long-range repetition, and in fixed-size chunks, to detect bad spans that the overall ratio would hide.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions.cells import column, columns
from starwright.llm.tasks import (
    byte_view,
    map_column,
    lengths_to_offsets,
    offsets_to_parent_indices,
    exclude_names,
)
from starwright.llm.text_statistics import TextStatistics

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_COMPRESSION_LEVEL = 3
# The magic number, frame header and first block header are fixed overhead, so the ratio excludes them.
_FRAME_OVERHEAD_BYTES = 9
_METRICS_SCHEMA = ", ".join(
    [
        *(f"{name} long" for name in TextStatistics._fields),
        "ratio double, least_ratio double, most_ratio double",
        "repetitive_share double, incompressible_share double",
    ]
)


class Band(NamedTuple):
    """Minimum and maximum acceptable compression ratio (compressed / original) for a text of ``size`` bytes."""

    size: int
    least: float
    most: float


# Prose and source code have ratios of about 0.65 at 256 bytes, 0.5 at 1 KiB and 0.4 at 16 KiB. The lower bounds
# are under half of that, to allow for scripts with two or three bytes per character. The upper bounds are
# slightly below the ratios for Base64: 0.91, 0.79 and 0.75.
PROSE_BANDS = (
    Band(64, 0.30, 1.00),
    Band(256, 0.28, 0.88),
    Band(1_024, 0.21, 0.75),
    Band(4_096, 0.17, 0.69),
    Band(16_384, 0.14, 0.67),
    Band(1_048_576, 0.09, 0.65),
)


@dataclass(frozen=True)
class CompressionBands:
    """Ratio bounds by text size, the chunk size, and the maximum fraction of bytes in out-of-range chunks."""

    bands: Sequence[Band] = PROSE_BANDS
    chunk_bytes: int = 1_024
    most_bad_share: float = 0.3

    def __post_init__(self) -> None:
        sizes = [0, *(band.size for band in self.bands)]
        if (
            not self.bands
            or self.chunk_bytes < 1
            or any(a >= b for a, b in pairwise(sizes))
        ):
            raise ValueError(
                "there must be bands in ascending order of size, and chunks of at least a byte"
            )

    def limits(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the min and max ratio per size, interpolated linearly in log size and clamped at the ends."""
        band_sizes, lower, upper = np.array(self.bands).T
        return tuple(
            np.interp(np.log(np.maximum(sizes, 1)), np.log(band_sizes), bound)
            for bound in (lower, upper)
        )

    def chunks(self, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chunk the texts delimited by ``offsets``, returning each chunk's text index and the chunk offsets."""
        first_chunks = lengths_to_offsets(-(-np.diff(offsets) // self.chunk_bytes))
        text_idx = offsets_to_parent_indices(first_chunks)
        starts = (
            offsets[text_idx]
            + (np.arange(len(text_idx)) - first_chunks[text_idx]) * self.chunk_bytes
        )
        return text_idx, np.append(starts, offsets[-1])

    def measure(self, texts: pa.Array) -> Sequence:
        """Return each text's ratio, its bounds, and the byte fractions in chunks below and above chunk bounds."""
        data, offsets = byte_view(texts)
        sizes = np.diff(offsets)
        text_idx, chunk_offsets = self.chunks(offsets)
        chunk_ratios = compute_compression_ratios(data, chunk_offsets)
        chunk_sizes = np.diff(chunk_offsets)
        lower, upper = self.limits(chunk_sizes)
        outlier_masks = (chunk_ratios < lower, chunk_ratios > upper)
        outlier_bytes = (
            np.bincount(text_idx, chunk_sizes * mask, len(sizes))
            for mask in outlier_masks
        )
        text_ratios = pa.array(
            compute_compression_ratios(data, offsets), mask=sizes == 0
        )
        return (
            text_ratios,
            *self.limits(sizes),
            *(count / np.maximum(sizes, 1) for count in outlier_bytes),
        )


def apply_quality_rules(
    documents: DataFrame,
    bands: CompressionBands = CompressionBands(),
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
    text_column: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``keep`` columns, metrics, ``base_failed``, rejection ``reason`` if any, and ``kept``.

    The metrics come from :class:`TextStatistics` and :meth:`CompressionBands.measure`. The base rules
    reject ``too_few_words`` and ``repeated_words``. Other texts are rejected as ``repetitive`` or
    ``incompressible`` if their overall ratio is out of range, or as ``repetitive_chunks`` or
    ``incompressible_chunks`` if both kinds of chunk together exceed the allowed fraction. Values exactly
    on a threshold pass.

    Rows are evaluated independently in one pass without a shuffle, so duplicates are preserved and empty
    input returns no rows. A null text is treated as empty: it has a null ratio and too few words. Long
    texts are not truncated and can use up to 50 times their size in memory. Output columns replace
    ``keep`` columns of the same name.
    """

    def compute_metrics(texts: pa.Array) -> Sequence:
        return *TextStatistics.of(texts), *bands.measure(texts)

    repetitive_share = F.col("repetitive_share")
    incompressible_share = F.col("incompressible_share")
    base_reason = F.when(F.col("n_words") < min_words, "too_few_words").when(
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"),
        "repeated_words",
    )
    chunk_reason = F.when(
        repetitive_share >= incompressible_share, "repetitive_chunks"
    ).otherwise("incompressible_chunks")
    reason = (
        base_reason.when(F.col("ratio") < F.col("least_ratio"), "repetitive")
        .when(F.col("ratio") > F.col("most_ratio"), "incompressible")
        .when(
            repetitive_share + incompressible_share > bands.most_bad_share, chunk_reason
        )
    )
    results = {
        "base_failed": base_reason.isNotNull(),
        "reason": reason,
        "kept": reason.isNull(),
    }
    return map_column(
        documents,
        text_column,
        compute_metrics,
        _METRICS_SCHEMA,
        exclude_names(keep, results),
    ).withColumns(results)


def filter_by_quality_rules(
    documents: DataFrame,
    bands: CompressionBands = CompressionBands(),
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that pass :func:`apply_quality_rules`, preserving all input columns regardless of name."""
    packed_df = documents.select(
        F.struct(*columns(documents.columns)).alias("row"),
        column(text_column).alias("text"),
    )
    return (
        apply_quality_rules(packed_df, bands, keep=["row"])
        .filter("kept")
        .select("row.*")
    )


def compute_compression_ratios(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return compressed size divided by original size for each byte range delimited by ``offsets``."""
    compress = zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL, write_content_size=False
    ).compress
    view = memoryview(data)
    compressed_sizes = np.array(
        [len(compress(view[start:end])) for start, end in pairwise(offsets.tolist())]
    )
    return (compressed_sizes - _FRAME_OVERHEAD_BYTES) / np.maximum(np.diff(offsets), 1)
