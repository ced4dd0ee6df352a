"""Parallel record boundary detection for CSV files with line breaks in quoted cells.

Whether a split starts inside a quoted cell depends on all preceding input. However, a line can start in
only two quote states, each of which determines its end state, and the same holds for a whole split. The
first pass computes both end states for every split, and chaining these summaries in file order gives each
split's actual start state. The second pass joins the lines of each record within the task that reads them.
Only the few records that cross a split or Arrow batch boundary are shuffled.

No heuristics are used: the records match those of a strict sequential parser starting at the first byte.
Invalid quoting terminates a record at the end of the line where it is detected.
"""

from __future__ import annotations

from collections.abc import Iterator, Set
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starwright.functions.code_pages import UTF_8
from starwright.functions.csv_cells import (
    continues_quoted_cell,
    has_unclosed_quote,
    strip_carriage_return,
)
from starwright.operators.lookup import lookup
from starwright.operators.numbering import with_running_totals
from starwright.session import register_module_by_value
from starwright.sources.scratch import create_scratch_dir
from starwright.sources.stray_quotes import (
    RecordSize,
    QuoteValidator,
    prepare_quote_validation,
)
from starwright.sources.tables import (
    SizedTable,
    materialize,
    materialize_step,
    write_table,
)
from starwright.sources.text_files import group_by_split, scan_in_fixed_splits

register_module_by_value(__name__)

MAX_RECORD_BYTES = 16 * 1024 * 1024

# Whole records rarely repeat, so they only compress well with a codec that uses entropy coding.
_TEXT_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}
_SPLIT_SUMMARY_SCHEMA = pa.schema(
    {
        "file_id": pa.string(),
        "split_start": pa.int64(),
        "split": pa.int64(),
        "lines": pa.int64(),
        "first_text": pa.int64(),
        "opens": pa.bool_(),
        "stays_open": pa.bool_(),
    }
)
# A fragment (or piece) is the part of a record within one batch of one split; most are complete records.
_FRAGMENT_SCHEMA = pa.schema(
    {
        "split": pa.int64(),
        "place": pa.int64(),
        "line_count": pa.int64(),
        "begins": pa.bool_(),
        "ends": pa.bool_(),
        "text": pa.string(),
    }
)


def read_records(
    spark: SparkSession,
    path: str,
    *,
    multi_line: bool = True,
    longest_bytes: int = MAX_RECORD_BYTES,
    line_end: str = "\n",
    encoding: str = UTF_8,
    most_cells: int | None = None,
) -> DataFrame:
    """Read the files under ``path`` as CSV records. Every line belongs to exactly one record.

    Each record has a ``file_id`` (the file's path), the 1-based ``line_no`` of its first line, a
    ``line_count``, and its ``text``, which preserves line endings inside cells. An empty line is
    an empty record, and ``is_header`` flags the first non-empty record of each file.

    An unclosed quote would pull the rest of its file into a single task, so a multi-line record
    larger than ``longest_bytes`` is flagged ``too_long`` and its text is truncated to the first line.
    Without ``multi_line``, each line is a record regardless of quoting. CRLF line endings work with the
    default ``line_end``; a custom one is read as a line feed inside a cell. A record that cannot be
    decoded with ``encoding`` is flagged ``bad_encoding``.

    With ``most_cells``, lines are joined only if they form a valid record with at most that many cells.
    Otherwise the first line becomes its own record; see :mod:`starwright.sources.stray_quotes`.
    """
    lines = _with_quote_states(
        scan_in_fixed_splits(spark, path, line_end, encoding), multi_line
    )
    validate_quotes: QuoteValidator = iter
    if most_cells is not None:
        lines, validate_quotes = prepare_quote_validation(
            lines, RecordSize(longest_bytes, most_cells)
        )
    splits = _compute_split_offsets(lines, validate_quotes)
    # Safe to collect: at most one ID per split, which is smaller than Spark's own split list.
    in_quote_splits = {
        row.split for row in splits.df.where("begins_inside").select("split").collect()
    }
    fragments_df = lines.drop("file_id", "split_start", "has_text").mapInArrow(
        lambda batches: _join_lines(in_quote_splits, validate_quotes(batches)),
        from_arrow_schema(_FRAGMENT_SCHEMA),
    )
    is_complete = F.col("begins") & F.col("ends")
    metrics = {"broken_off": F.count_if(~is_complete)}
    fragments = write_table(
        fragments_df,
        create_scratch_dir(spark),
        "pieces",
        metrics=metrics,
        options=_TEXT_WRITE_OPTIONS,
    )

    complete_df = _locate_fragments(fragments.df.where(is_complete), splits).drop(
        "begins"
    )
    records = complete_df.withColumn("bytes", F.octet_length("text").cast("bigint"))
    if fragments.metrics["broken_off"]:
        incomplete_df = _locate_fragments(fragments.df.where(~is_complete), splits)
        records = records.unionByName(
            materialize_step(
                spark, partial(_assemble_records, incomplete_df, longest_bytes)
            ).df
        )
    too_long = (F.col("line_count") > 1) & (F.col("bytes") > longest_bytes)
    text = F.make_valid_utf8(F.when(too_long, _first_line()).otherwise(F.col("text")))
    error_flags = {"too_long": too_long, "bad_encoding": ~F.is_valid_utf8("text")}
    return records.withColumns(
        {**error_flags, "text": strip_carriage_return(text)}
    ).drop("bytes")


def _with_quote_states(lines: DataFrame, multi_line: bool) -> DataFrame:
    """Flag whether each line ends in quotes when it starts outside (``opens``) or inside (``stays_open``)."""
    line = F.col("line")
    return lines.withColumns(
        {
            "split": F.xxhash64("file_id", "split_start"),
            "has_text": ~line.isin("", "\r"),
            "opens": has_unclosed_quote(line) if multi_line else F.lit(False),
            "stays_open": continues_quoted_cell(line) if multi_line else F.lit(False),
        }
    )


def _compute_split_offsets(
    lines: DataFrame, validate_quotes: QuoteValidator
) -> SizedTable:
    """Compute each split's file, line offset, initial quote state and header position."""
    summaries = lines.drop("line").mapInArrow(
        lambda batches: _summarize_splits(validate_quotes(batches)),
        from_arrow_schema(_SPLIT_SUMMARY_SCHEMA),
    )
    preceding_window = (
        Window.partitionBy("file_id")
        .orderBy("split_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # A split whose two end states are equal resets the quote state. Any other split flips or preserves it.
    opens = F.col("opens")
    stays_open = F.col("stays_open")
    flips = F.col("flips")
    flip_counts_df = summaries.withColumn(
        "flips", F.count_if(opens & ~stays_open).over(preceding_window)
    )
    last_reset = F.last(
        F.when(opens == stays_open, opens.cast("int") + flips), ignorenulls=True
    ).over(preceding_window)
    offsets_df = flip_counts_df.select(
        "split",
        "file_id",
        F.coalesce(F.sum("lines").over(preceding_window), F.lit(0)).alias(
            "lines_before"
        ),
        ((F.coalesce(last_reset, F.lit(0)) + flips) % 2 == 1).alias("begins_inside"),
        F.when(
            F.count("first_text").over(preceding_window) == 0, F.col("first_text")
        ).alias("header_place"),
    )
    return materialize(
        offsets_df, last_header_place=F.coalesce(F.max("header_place"), F.lit(0))
    )


def _locate_fragments(pieces: DataFrame, splits: SizedTable) -> DataFrame:
    line_offset = F.col("place")
    # The first predicate is pushed down to the scan, so filtering for headers skips nearly all Parquet pages.
    is_header = (
        line_offset <= splits.metrics["last_header_place"]
    ) & line_offset.eqNullSafe(F.col("header_place"))
    return lookup(pieces, splits, "split").select(
        "file_id",
        (F.col("lines_before") + line_offset + 1).alias("line_no"),
        "line_count",
        is_header.alias("is_header"),
        "text",
        "begins",
    )


def _assemble_records(pieces: DataFrame, longest_bytes: int) -> DataFrame:
    """Reassemble records from fragments. Sizes are computed first to avoid collecting oversized records."""
    record_starts = {"record": F.col("begins").cast("int")}
    numbered_df = materialize(
        with_running_totals(materialize(pieces), ["file_id", "line_no"], record_starts)
    ).df
    record_bytes = F.sum(F.octet_length("text") + 1) - 1
    record_sizes = materialize(
        numbered_df.groupBy("record").agg(record_bytes.alias("bytes"))
    )
    text = F.when(F.col("bytes") <= longest_bytes, F.col("text")).when(
        F.col("begins"), _first_line()
    )
    sorted_fragments = F.sort_array(
        F.collect_list(F.when(F.isnotnull("text"), F.struct("line_no", "text")))
    )
    return (
        lookup(numbered_df, record_sizes, "record")
        .withColumn("text", text)
        .groupBy("file_id", "record", "bytes")
        .agg(
            F.min("line_no").alias("line_no"),
            F.sum("line_count").alias("line_count"),
            F.max("is_header").alias("is_header"),
            F.array_join(sorted_fragments["text"], "\n").alias("text"),
        )
        .drop("record")
    )


def _first_line() -> Column:
    return F.substring_index("text", "\n", 1)


def _summarize_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    summaries = []
    for _, split_batches in group_by_split(batches):
        line_count, first_text_offset, end_states = 0, None, (False, True)
        for batch in split_batches:
            end_states = [
                bool(_ends_inside_quotes(batch, in_quotes)[-1])
                for in_quotes in end_states
            ]
            if first_text_offset is None and batch["has_text"].true_count:
                first_text_offset = line_count + batch["has_text"].index(True).as_py()
            line_count += len(batch)
        split_key = [batch[name][0].as_py() for name in _SPLIT_SUMMARY_SCHEMA.names[:3]]
        summaries.append(
            dict(
                zip(
                    _SPLIT_SUMMARY_SCHEMA.names,
                    [*split_key, line_count, first_text_offset, *end_states],
                )
            )
        )
    yield pa.RecordBatch.from_pylist(summaries, _SPLIT_SUMMARY_SCHEMA)


def _join_lines(
    in_quote_splits: Set[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for split_id, split_batches in group_by_split(batches):
        in_quotes = split_id in in_quote_splits
        line_offset = 0
        for batch in split_batches:
            ends_in_quotes = _ends_inside_quotes(batch, in_quotes)
            bounds = np.flatnonzero(np.r_[True, ~ends_in_quotes[:-1], True])
            first_indices = bounds[:-1]
            last_indices = bounds[1:] - 1
            fragment_lines = pa.ListArray.from_arrays(
                bounds, batch["line"].cast(pa.string())
            )
            begins_record = (first_indices > 0) | (not in_quotes)
            arrays = [
                np.full(len(first_indices), split_id),
                line_offset + first_indices,
                np.diff(bounds),
                begins_record,
                ~ends_in_quotes[last_indices],
            ]
            yield pa.record_batch(
                [*arrays, pc.binary_join(fragment_lines, "\n")], _FRAGMENT_SCHEMA
            )
            in_quotes = bool(ends_in_quotes[-1])
            line_offset = line_offset + len(batch)


def _ends_inside_quotes(batch: pa.RecordBatch, starts_in_quotes: bool) -> np.ndarray:
    """Return a mask of the lines that end inside a quoted cell, for a batch of consecutive lines."""
    opens, stays_open = (
        np.r_[starts_in_quotes, batch[name].to_numpy(zero_copy_only=False)]
        for name in ("opens", "stays_open")
    )
    flip_parity = np.logical_xor.accumulate(opens & ~stays_open)
    last_reset = np.maximum.accumulate(
        np.where(opens == stays_open, np.arange(len(opens)), 0)
    )
    return (opens[last_reset] ^ flip_parity[last_reset] ^ flip_parity)[1:]
