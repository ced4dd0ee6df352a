"""Read text files in input splits, so that a large file is processed by multiple tasks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from starwright.functions.code_pages import UTF_8, decode_bytes
from starwright.functions.csv_cells import strip_carriage_return
from starwright.operators.lookup import lookup
from starwright.operators.schema import create_literal_df
from starwright.session import clone_session, register_module_by_value
from starwright.sources.files import get_listing_settings
from starwright.sources.tables import materialize

register_module_by_value(__name__)


def scan_text(
    reader: DataFrameReader | DataStreamReader, path: str, line_sep: str = "\n"
) -> DataFrame:
    """Read one row per ``line``, delimited by ``line_sep``, with its ``file_id`` and ``split_start`` offset."""
    text_df = reader.options(lineSep=line_sep, recursiveFileLookup="true").text(path)
    return text_df.select(
        F.col("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line"),
    )


def scan_in_fixed_splits(
    spark: SparkSession, path: str, line_sep: str = "\n", encoding: str = UTF_8
) -> DataFrame:
    """Run :func:`scan_text` and decode the lines, using the same splits and tasks in every job.

    Spark recomputes file splits for each job from the reading session's settings and the cores
    available at the time. The files are therefore read through a cloned session that pins both.
    """
    partition_conf = {
        "spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism)
    }
    lines_df = scan_text(
        clone_session(spark, partition_conf | get_listing_settings(spark)).read,
        path,
        line_sep,
    )
    lines_df = lines_df.withColumn("line", decode_bytes(F.col("line"), encoding))
    # A union uses the session of its first DataFrame, so this rebinds the result to the caller's session.
    return create_literal_df(spark, [], lines_df.schema).limit(0).union(lines_df)


def add_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Return ``file_id``, a 1-based ``line_no``, and ``line_text`` without its line terminator.

    A task reads a split in order, so its lines get consecutive row IDs. Only per-split counts are
    shuffled to compute each split's line offset within its file. The lines are scanned again instead
    of being shuffled or copied, so the input must have fixed splits or be a micro-batch.
    """
    tagged_df = lines_df.withColumn("tag", F.monotonically_increasing_id())
    split_stats_df = tagged_df.groupBy("file_id", "split_start").agg(
        F.count("*").alias("lines"), F.min("tag").alias("first_tag")
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_id").orderBy("split_start")
    )
    offset = cumulative_lines - F.col("lines") + 1 - F.col("first_tag")
    split_offsets = materialize(
        split_stats_df.select("file_id", "split_start", offset.alias("shift"))
    )
    return lookup(tagged_df, split_offsets, ["file_id", "split_start"]).select(
        "file_id",
        (F.col("tag") + F.col("shift")).alias("line_no"),
        strip_carriage_return(F.col("line")).alias("line_text"),
    )


def group_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group a task's record batches by ``split``, slicing at split boundaries and preserving line order."""

    def slice_batches() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            split_ids = batch["split"].to_numpy()
            for start, end in pairwise(
                np.flatnonzero(np.r_[True, split_ids[1:] != split_ids[:-1], True])
            ):
                yield batch.slice(start, end - start)

    return groupby(slice_batches(), lambda batch: batch["split"][0].as_py())
