"""Find duplicate 64-bit integers without shuffling one row per value."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starwright.session import register_module_by_value

register_module_by_value(__name__)

# Approximate number of values a task sorts in memory at once, regardless of table and split size.
NUMBERS_PER_SORT = 1_000_000

_PARTIAL_COUNTS_SCHEMA = "bucket int, numbers array<bigint>, counts array<int>"


def count_duplicate_values(df: DataFrame, most_rows: int) -> DataFrame:
    """Return each duplicated value in the single, non-null ``bigint`` column, with its exact ``count``.

    Values are pre-aggregated map-side, so hot keys cause no skew, and are shuffled as one array per
    bucket. They should be hashes, since buckets are equal-width ranges. ``most_rows`` affects only
    the number of buckets, never the result.
    """
    (column_name,) = df.columns
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    buckets = max(math.ceil(most_rows / NUMBERS_PER_SORT), parallelism)
    partial_counts_df = df.mapInArrow(
        partial(_pack_partial_counts, buckets, NUMBERS_PER_SORT), _PARTIAL_COUNTS_SCHEMA
    )
    duplicates_df = partial_counts_df.repartitionById(buckets, "bucket").mapInArrow(
        _merge_partial_counts, "number bigint, count bigint"
    )
    return duplicates_df.toDF(column_name, "count")


def _pack_partial_counts(
    buckets: int, run_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    lower_bounds = np.array(
        [2**64 * bucket // buckets - 2**63 for bucket in range(buckets)], np.int64
    )
    for chunk in _iter_chunks(batches, run_length):
        values, counts = np.unique(chunk, return_counts=True)
        bucket_starts = np.searchsorted(values, lower_bounds)
        non_empty_buckets = np.flatnonzero(np.diff(bucket_starts, append=len(values)))
        offsets = pa.array(
            np.append(bucket_starts[non_empty_buckets], len(values)), pa.int32()
        )
        list_arrays = [
            pa.ListArray.from_arrays(offsets, array)
            for array in (values, counts.astype(np.int32))
        ]
        yield pa.record_batch(
            [non_empty_buckets.astype(np.int32), *list_arrays],
            ["bucket", "numbers", "counts"],
        )


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], run_length: int
) -> Iterator[np.ndarray]:
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch.column(0).to_numpy())
        buffered_rows += batch.num_rows
        if buffered_rows >= run_length:
            yield np.concatenate(buffer)
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield np.concatenate(buffer)


def _merge_partial_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if not (all_batches := list(batches)):
        return
    values, counts = (
        np.concatenate([batch[name].flatten().to_numpy() for batch in all_batches])
        for name in ("numbers", "counts")
    )
    unique_values, totals = np.unique(values, return_counts=True)
    is_repeated = counts > 1
    np.add.at(
        totals,
        np.searchsorted(unique_values, values[is_repeated]),
        counts[is_repeated].astype(np.int64) - 1,
    )
    yield pa.record_batch(
        [unique_values[totals > 1], totals[totals > 1]], ["number", "count"]
    )
