"""Shuffle billions of small fixed-size records without the overhead of one Spark row per record.

All records that a chunk sends to the same bucket are serialized into one binary *block*. Blocks use a
columnar layout so that shuffle compression can exploit repeated values.

The bucket count grows with the data, which would eventually shrink blocks to single records, so each
task's fan-out is capped at 512. With more buckets than that, the shuffle takes multiple hops: records
first go to a relay task for a range of buckets, which combines the blocks of many chunks and forwards
the records to a narrower range or to their final bucket.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from starwright.llm.tasks import Batches, byte_view, map_batches, run_offsets, iter_runs
from starwright.session import get_shuffle_partitions

RECORDS_PER_BUCKET = 1_000_000
FAN_OUT = 512

# A (bucket_ids, records) pair with one bucket id per record.
BucketedRecords = tuple[np.ndarray, np.ndarray]

_BUCKET_FIELD = "_bucket"
_SCHEMA = "bucket int, records binary"


def compute_num_buckets(spark: SparkSession, records: float) -> int:
    """Return enough buckets for each to fit in a task's memory, and at least the shuffle partition count."""
    return max(get_shuffle_partitions(spark), math.ceil(records / RECORDS_PER_BUCKET))


@dataclass(frozen=True)
class RecordShuffle:
    """A pending shuffle of records of one NumPy dtype to ``buckets`` tasks, one whole bucket per task."""

    df: DataFrame
    record: np.dtype
    buckets: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        emit: Callable[[Batches], Iterable[BucketedRecords]],
        record: np.dtype,
        buckets: int,
    ) -> RecordShuffle:
        """Create a shuffle of the records that ``emit`` produces from each partition's batches."""
        labelled_dtype = np.dtype([*record.descr, (_BUCKET_FIELD, "i4")])
        for span in _compute_relay_spans(buckets):
            routed_df = map_batches(
                df,
                partial(
                    _serialize_records,
                    partial(_route_to_relays, emit, labelled_dtype, span, buckets),
                ),
                _SCHEMA,
            )
            df = routed_df.repartitionById(buckets, "bucket")
            emit = partial(_deserialize_and_apply, labelled_dtype, _forward_from_relay)
        return cls(
            map_batches(df, partial(_serialize_records, emit), _SCHEMA), record, buckets
        )

    def forward(
        self, step: Callable[[np.ndarray], BucketedRecords], record: np.dtype
    ) -> RecordShuffle:
        """Apply ``step`` to each bucket's records and shuffle its output. Record order is not guaranteed."""
        return RecordShuffle.of(
            self._dealt(),
            partial(_deserialize_and_apply, self.record, step),
            record,
            self.buckets,
        )

    def deliver(self, step: Callable[[np.ndarray], Sequence], schema: str) -> DataFrame:
        """Apply ``step`` to each bucket's records and return the resulting columns as a DataFrame."""
        return map_batches(
            self._dealt(), partial(_deserialize_and_apply, self.record, step), schema
        )

    def _dealt(self) -> DataFrame:
        return self.df.repartitionById(self.buckets, "bucket")


def _compute_relay_spans(buckets: int) -> list[int]:
    """Return, for each hop except the last, the number of consecutive buckets that share relays."""
    num_hops = next(n for n in range(1, 33) if FAN_OUT**n >= buckets)
    fan_out = math.ceil(buckets ** (1 / num_hops))
    return [fan_out**remaining_hops for remaining_hops in range(num_hops - 1, 0, -1)]


def _route_to_relays(
    emit: Callable[[Batches], Iterable[BucketedRecords]],
    labelled: np.dtype,
    span: int,
    buckets: int,
    batches: Batches,
) -> Iterator[BucketedRecords]:
    """Pick relays round-robin within each bucket range, so each task receives about one bucket of data."""
    for counter, (bucket_ids, records) in enumerate(
        emit(batches), TaskContext.get().partitionId()
    ):
        routed = np.empty(len(records), labelled)
        routed[list(records.dtype.names)], routed[_BUCKET_FIELD] = records, bucket_ids
        range_starts = np.arange(0, buckets, span)
        yield (range_starts + counter % np.minimum(span, buckets - range_starts))[
            routed[_BUCKET_FIELD] // span
        ], routed


def _forward_from_relay(labelled: np.ndarray) -> BucketedRecords:
    return labelled[_BUCKET_FIELD], labelled[list(labelled.dtype.names[:-1])]


def _serialize_records(
    emit: Callable[[Batches], Iterable[BucketedRecords]], batches: Batches
) -> Iterator[Sequence]:
    for bucket_ids, records in emit(batches):
        # There are few distinct destinations, so dictionary-encode them as uint16, which NumPy sorts in linear time.
        bucket_codes = pa.array(bucket_ids).dictionary_encode().indices.to_numpy()
        order = np.argsort(bucket_codes.astype(np.uint16), kind="stable")
        bucket_ids, fields = bucket_ids[order], [
            records[name][order] for name in records.dtype.names
        ]
        blocks = [
            b"".join(field[start:end].tobytes() for field in fields)
            for start, end in iter_runs(bucket_ids)
        ]
        yield bucket_ids[run_offsets(bucket_ids)[:-1]].astype(np.int32), blocks


def _deserialize_and_apply(
    record: np.dtype, step: Callable[[np.ndarray], Sequence], batches: Batches
) -> Iterator[Sequence]:
    record_arrays = []
    for batch in batches:
        data, offsets = byte_view(batch["records"])
        counts = np.diff(offsets) // record.itemsize
        records = np.empty(counts.sum(), record)
        for name in record.names:
            field, field_offset = record.fields[name]
            starts = (offsets[:-1] + field_offset * counts).tolist()
            slices = [
                data[start : start + count * field.itemsize]
                for start, count in zip(starts, counts)
            ]
            records[name] = (
                np.concatenate(slices).view(field.base).reshape(-1, *field.shape)
            )
        record_arrays.append(records)
    if record_arrays:
        records = np.concatenate(record_arrays)
        record_arrays.clear()
        yield step(records)
