"""Distinguish stray quotes from quotes that open a multiline CSV cell, in parallel across input splits.

With a strict parser, a stray quote consumes every line up to the next quote, and the rest of a valid
record may then be misread as new records. Here, a line with an unclosed quote starts a multiline record
only if that record is valid. Otherwise the line alone is treated as a malformed record, and parsing
restarts on the next line.

Validity depends only on the following lines, up to the first one that would end a record. A first pass
measures that span from the start of every split, and these summaries give each split the lookahead it
needs past its own end. Each task then validates its own lines, buffering only those that might still
form a single record. The lines are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starwright.functions.csv_cells import split_line, strip_carriage_return
from starwright.session import register_module_by_value
from starwright.sources.text_files import group_by_split

register_module_by_value(__name__)

QuoteValidator = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

_SIZE_COLUMNS = ["bytes", "cells", "first_cells"]
_SPLIT_HEAD_SCHEMA = pa.schema(
    {
        "file_id": pa.string(),
        "split_start": pa.int64(),
        "split": pa.int64(),
        "bytes": pa.int64(),
        "cells": pa.int64(),
        "closes": pa.bool_(),
    }
)


class RecordSize(NamedTuple):
    """The byte and cell counts of a full or partial record."""

    bytes: int
    cells: int


def prepare_quote_validation(
    lines_df: DataFrame, most: RecordSize
) -> tuple[DataFrame, QuoteValidator]:
    """Return the lines with size columns, and a validator that keeps ``opens`` true only for valid records.

    The validator consumes a task's batches in order, in the same Python worker that processes them next.

    ``lines_df`` must be a scan with fixed splits and ``split``, ``opens`` and ``stays_open`` columns. A record
    is valid if its last quote is closed, no text follows a closing quote, and its size does not exceed ``most``.
    """
    line, quote = F.col("line"), F.lit('"')
    closed_line = F.concat(line, quote)
    continuation = F.concat(
        quote,
        F.when(F.col("stays_open"), closed_line).otherwise(strip_carriage_return(line)),
    )
    # Count malformed quoting as enough cells to push any record over the limit.
    extra_cells = F.coalesce(_cell_count(continuation) - 1, F.lit(most.cells))
    sized_df = lines_df.withColumns(
        {
            "bytes": F.octet_length(line) + 1,
            "cells": F.when(line.contains(quote), extra_cells).otherwise(0),
            "first_cells": F.when(F.col("opens"), _cell_count(closed_line)).otherwise(
                0
            ),
        }
    )
    return sized_df, partial(
        _validate_opening_quotes, _compute_continuation_sizes(sized_df, most), most
    )


def _cell_count(line: Column) -> Column:
    return F.array_size(split_line(line))


def _compute_continuation_sizes(
    sized_df: DataFrame, most: RecordSize
) -> dict[int, RecordSize]:
    """Return the remaining size of a record left open at the end of each split, where it could still be valid."""
    heads_df = sized_df.drop("line", "first_cells").mapInArrow(
        _measure_split_heads, from_arrow_schema(_SPLIT_HEAD_SCHEMA)
    )
    reverse_window = Window.partitionBy("file_id").orderBy(F.desc("split_start"))
    record_window = Window.partitionBy("file_id", "ends_ahead").orderBy(
        F.desc("split_start")
    )
    end_counts_df = heads_df.withColumn(
        "ends_ahead", F.count_if("closes").over(reverse_window)
    )
    sizes_to_end = {
        name: F.when(F.col("ends_ahead") > 0, F.sum(name).over(record_window))
        for name in RecordSize._fields
    }
    lookahead_df = end_counts_df.withColumns(sizes_to_end).withColumns(
        {name: F.lag(name).over(reverse_window) for name in sizes_to_end}
    )
    # Safe to collect: at most three numbers per split, which is smaller than Spark's own split metadata.
    valid_df = lookahead_df.where(
        (F.col("bytes") < most.bytes) & (F.col("cells") < most.cells)
    )
    return {
        split: RecordSize(*size)
        for split, *size in valid_df.select("split", *RecordSize._fields).collect()
    }


def _measure_split_heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum each split's line sizes through the first line that ``closes`` an open record, or all if none does."""
    heads = []
    for _, split_batches in group_by_split(batches):
        head_size = dict.fromkeys(RecordSize._fields, 0)
        for batch in split_batches:
            closing_index = batch["stays_open"].index(False).as_py()
            for name in head_size:
                head_size[name] += (
                    batch[name][: closing_index + 1 or None].sum().as_py()
                )
            if closing_index >= 0:
                break
        split_keys = {
            name: batch[name][0].as_py() for name in _SPLIT_HEAD_SCHEMA.names[:3]
        }
        heads.append({**split_keys, **head_size, "closes": closing_index >= 0})
    yield pa.RecordBatch.from_pylist(heads, _SPLIT_HEAD_SCHEMA)


def _validate_opening_quotes(
    beyond: Mapping[int, RecordSize],
    most: RecordSize,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for split, split_batches in group_by_split(batches):
        buffer = []
        for split_batch in split_batches:
            buffer.append(split_batch)
            # Recheck unresolved lines only after the buffer has doubled in size, to keep the total work linear.
            if (
                len(buffer) > 1
                and sum(batch.nbytes for batch in buffer) < 2 * buffer[0].nbytes
            ):
                continue
            combined = pa.concat_batches(buffer)
            known_valid, maybe_valid = (
                _starts_valid_record(combined, size, most)
                for size in (most, RecordSize(0, 0))
            )
            first_unresolved = np.r_[known_valid != maybe_valid, True].argmax()
            yield _with_opens_flag(combined, known_valid).slice(0, first_unresolved)
            buffer = [combined.slice(first_unresolved)]
        combined = pa.concat_batches(buffer)
        yield _with_opens_flag(
            combined, _starts_valid_record(combined, beyond.get(split, most), most)
        )


def _starts_valid_record(
    batch: pa.RecordBatch, continuation_size: RecordSize, most: RecordSize
) -> np.ndarray:
    """Return a mask of the lines that start a multiline record no larger than ``most``.

    A record still open at the end of the batch is assumed to end after a further ``continuation_size``.
    """
    opens, stays_open, line_bytes, cells, first_cells = (
        batch[name].to_numpy(zero_copy_only=False)
        for name in ("opens", "stays_open", *_SIZE_COLUMNS)
    )
    starts = np.flatnonzero(opens)
    closing_indices = np.flatnonzero(np.r_[~stays_open, True])
    ends = closing_indices[np.searchsorted(closing_indices, starts, "right")]
    cum_bytes, cum_cells = (
        np.append(*counts).cumsum(dtype=np.int64)
        for counts in zip((line_bytes, cells), continuation_size)
    )
    within_byte_limit = (
        line_bytes[starts] - 1 + cum_bytes[ends] - cum_bytes[starts] <= most.bytes
    )
    within_cell_limit = (
        first_cells[starts] + cum_cells[ends] - cum_cells[starts] <= most.cells
    )
    is_valid = np.zeros(len(batch), bool)
    is_valid[starts] = within_byte_limit & within_cell_limit
    return is_valid


def _with_opens_flag(batch: pa.RecordBatch, opens: np.ndarray) -> pa.RecordBatch:
    column_index = batch.schema.get_field_index("opens")
    return batch.set_column(
        column_index, batch.field(column_index), pa.array(opens)
    ).drop_columns(_SIZE_COLUMNS)
