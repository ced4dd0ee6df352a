"""Helpers for running NumPy transforms in Spark tasks and viewing Arrow batches as flat arrays."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starwright.functions.cells import column, columns, sum_or_zero
from starwright.session import default_settings, shared_folder
from starwright.sources.files import resolve_hadoop_path, join_path
from starwright.sources.tables import SizedTable, materialize_step

Batches = Iterator[pa.RecordBatch]
BatchTransform = Callable[[Batches], Iterable[Sequence]]

CHUNK_BYTES = 2 * 1024 * 1024
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Upstream shuffle files are no longer needed once a result is materialized.
_CHECKPOINT_CONFIG = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def store(
    spark: SparkSession, step: Callable[[], DataFrame], **metrics: Column
) -> SizedTable:
    """Materialize the result of ``step`` in the shared folder and clean up its shuffle files and scratch tables."""
    with default_settings(spark, _CHECKPOINT_CONFIG):
        return materialize_step(spark, step, **metrics)


def map_batches(
    df: DataFrame, step: BatchTransform, schema: StructType | str
) -> DataFrame:
    """Apply ``step`` to each task's Arrow batches. ``step`` yields the columns of each output batch.

    Spark's default batches of up to 64 MiB would be buffered off-heap in both the JVM and the Python
    worker. If no batch size is configured, it is set to a few chunks for the rest of the session.
    """
    spark = df.sparkSession
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, 4 * CHUNK_BYTES)
    _distribute_package(spark, spark.sparkContext.applicationId)
    return df.mapInArrow(
        partial(_apply_batch_transform, step, to_arrow_schema(schema)), schema
    )


def map_column(
    df: DataFrame,
    input_column: str,
    compute: Callable[[pa.Array], Sequence],
    output_ddl: str,
    keep: Sequence[str],
) -> DataFrame:
    """Return the ``keep`` columns plus the columns ``compute`` derives from ``input_column`` for each row.

    ``output_ddl`` is the schema of the derived columns, which replace ``keep`` columns of the same name.
    """
    output_schema = StructType.fromDDL(output_ddl)
    passthrough_df = df.select(*columns(exclude_names(keep, output_schema.names)))
    names = [*passthrough_df.columns, input_column]
    input_df = df.select(*columns(names)).toDF(*(f"_{i}" for i in range(len(names))))
    return map_batches(
        input_df,
        partial(_compute_columns, compute),
        StructType([*passthrough_df.schema, *output_schema]),
    )


def exclude_names(names: Iterable[str], excluded: Iterable[str]) -> list[str]:
    """Return the names not in ``excluded``, compared case-insensitively as in Spark."""
    excluded_lower = {name.lower() for name in excluded}
    return [name for name in names if name.lower() not in excluded_lower]


def chunks(batches: Batches, chunk_bytes: int = CHUNK_BYTES) -> Batches:
    """Split batches into chunks of about ``chunk_bytes``, measured on the last column (text or list)."""
    for batch in batches:
        values = batch.columns[-1]
        sizes = (
            pc.binary_length(values)
            if _is_string_or_binary(values.type)
            else pc.list_value_length(values)
        )
        chunk_ids = (
            np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64) // chunk_bytes
        )
        for start, end in iter_runs(chunk_ids):
            yield batch.slice(start, end - start)


def count_text_bytes(documents: DataFrame, text: str = "text") -> int:
    """Return the total size of the text column in bytes, used to choose the number of buckets."""
    return documents.agg(sum_or_zero(F.octet_length(column(text)))).first()[0]


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their ``n + 1`` offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array without copying the bytes. Inverse of :func:`byte_view`."""
    buffers = map(
        pa.py_buffer, (offsets.astype(np.int32, copy=False), np.ascontiguousarray(data))
    )
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, *buffers])


def list_view(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of ``lists`` and their offsets. Nulls are treated as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from values and offsets. Inverse of :func:`list_view`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading zero."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, end)`` into one array."""
    lengths = ends - starts
    return np.repeat(ends - np.cumsum(lengths), lengths) + np.arange(lengths.sum())


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def iter_runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the ``(start, end)`` offsets of each run of equal values."""
    offsets = run_offsets(values).tolist()
    return zip(offsets, offsets[1:])


def isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ``values`` that occur in ``sorted_values``."""
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return (
        sorted_values[
            np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)
        ]
        == values
    )


def _is_string_or_binary(data_type: pa.DataType) -> bool:
    return data_type in (pa.string(), pa.binary(), pa.large_string(), pa.large_binary())


def _apply_batch_transform(
    step: BatchTransform, schema: pa.Schema, batches: Batches
) -> Batches:
    for output_columns in step(batches):
        arrays = [
            (
                _cast(values, field.type)
                if isinstance(values, pa.Array)
                else pa.array(values, field.type)
            )
            for values, field in zip(output_columns, schema, strict=True)
        ]
        if len(arrays[0]):
            yield pa.RecordBatch.from_arrays(arrays, schema=schema)
    # Python workers are reused across tasks and would otherwise hold their peak batch memory while idle.
    pa.default_memory_pool().release_unused()


def _cast(values: pa.Array, data_type: pa.DataType) -> pa.Array:
    """Cast to ``data_type``. Binary is reinterpreted as string, since Spark does not validate UTF-8."""
    return (
        values.view(data_type)
        if (values.type, data_type) == (pa.binary(), pa.string())
        else values.cast(data_type)
    )


def _compute_columns(
    compute: Callable[[pa.Array], Sequence], batches: Batches
) -> Iterator[Sequence]:
    for chunk in chunks(batches):
        *passthrough, input_values = chunk.columns
        yield *passthrough, *compute(input_values)


@cache
def _distribute_package(spark: SparkSession, application: str) -> None:
    """Ship this package to the application's executors as a zip file in the shared folder."""
    package_dir = Path(__file__).parents[1]
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module in sorted(package_dir.rglob("*.py")):
            zip_file.write(module, module.relative_to(package_dir.parent))
    archive_name = f"{package_dir.name}-{uuid.uuid4().hex}.zip"
    file_system, path = resolve_hadoop_path(
        spark, join_path(shared_folder(spark), archive_name)
    )
    stream = file_system.create(path)
    try:
        stream.write(bytearray(archive.getvalue()))
    finally:
        stream.close()
    file_system.deleteOnExit(path)
    spark.sparkContext.addPyFile(file_system.makeQualified(path).toString())
