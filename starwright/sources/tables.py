"""Read and write Parquet tables under a root directory, and collect size statistics for join planning."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from starwright.functions.cells import columns, quoted, sum_or_zero
from starwright.session import default_settings
from starwright.sources.files import join_path
from starwright.sources.scratch import (
    remove_scratch_dir,
    create_scratch_dir,
    scratch_scope,
)

ONE_FILE_PER_TASK = {"maxRecordsPerFile": "0"}

# Per-row and per-field overhead in a join's hash table, excluding variable-length data.
_ROW_OVERHEAD_BYTES = 48
_FIELD_BYTES = 16
_MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


@dataclass(frozen=True)
class SizedTable:
    """A DataFrame with its row count, uncompressed size in bytes, and any metrics collected with them."""

    df: DataFrame
    row_count: int
    byte_count: int
    metrics: Mapping[str, Any] = field(default_factory=dict)
    scratch_folder: str | None = None

    def free(self) -> None:
        """Delete the scratch files of a :func:`materialize` result. The table must not be read afterwards."""
        remove_scratch_dir(self.scratch_folder)

    def derive(self, df: DataFrame) -> SizedTable:
        """Attach this table's size statistics to a DataFrame derived from it.

        The size is safe for broadcast decisions only if ``df`` has no more rows and no more text, as after
        a filter, projection or grouping. Otherwise it is an estimate, suitable for choosing a task count.
        """
        return SizedTable(df, self.row_count, self.byte_count)

    def plus(self, other: SizedTable) -> SizedTable:
        """Return the union of both tables, using this table's columns."""
        union_df = self.df.unionByName(other.df.select(*columns(self.df.columns)))
        return SizedTable(
            union_df,
            self.row_count + other.row_count,
            self.byte_count + other.byte_count,
        )


def measure(df: DataFrame) -> SizedTable:
    """Compute a DataFrame's row count and size in bytes in a single aggregation."""
    return _to_sized_table(df, df.agg(*size_metrics(df)).first().asDict())


def table_path(root: str, name: str) -> str:
    """Return a table's directory, rejecting names that could resolve to the root or escape it."""
    if name in ("", ".", "..") or "/" in name:
        raise ValueError(f"not a table name: {name!r}")
    return join_path(root, name)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` under ``root``."""
    return spark.read.parquet(table_path(root, name))


def write_table(
    df: DataFrame,
    root: str,
    name: str,
    *,
    files: int | None = None,
    partition_by: Sequence[str] = (),
    open_files: int = 0,
    metrics: Mapping[str, Column] | None = None,
    options: Mapping[str, str] | None = None,
) -> SizedTable:
    """Overwrite the table ``name`` with ``df`` and return the written table.

    ``files`` repartitions the rows round-robin into that many files; without it there is no
    shuffle. The size and the aggregate ``metrics`` are observed during the write. ``options`` are
    passed to the Parquet writer. With ``partition_by``, each task sorts all of its rows, unless
    there are fewer partition directories than ``open_files``, its limit on concurrent writers.
    """
    path = table_path(root, name)
    output_df = df if files is None else df.repartition(files)
    observation = Observation()
    extra_metrics = [metric.alias(alias) for alias, metric in (metrics or {}).items()]
    writer = (
        output_df.observe(observation, *size_metrics(df), *extra_metrics)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        .options(**(options or {}))
        .partitionBy(*partition_by)
    )
    if files is not None:
        writer = writer.options(**ONE_FILE_PER_TASK)
    with default_settings(
        df.sparkSession, {_MAX_WRITERS_CONF: str(open_files)} if open_files else {}
    ):
        writer.parquet(path)
    return _to_sized_table(
        df.sparkSession.read.schema(df.schema).parquet(path), observation.get
    )


def materialize(df: DataFrame, **metrics: Column) -> SizedTable:
    """Compute ``df`` once and write it to shared scratch storage.

    This truncates lineage and makes generated row IDs stable, so later steps can read the result
    repeatedly and recovering from executor loss only requires rereading a file.
    """
    return materialize_step(df.sparkSession, lambda: df, **metrics)


def materialize_step(
    spark: SparkSession, build_df: Callable[[], DataFrame], **metrics: Column
) -> SizedTable:
    """:func:`materialize` the result of ``build_df``, then delete the intermediate scratch tables it created."""
    scratch_dir = create_scratch_dir(spark)
    with scratch_scope():
        return replace(
            write_table(build_df(), scratch_dir, "rows", metrics=metrics),
            scratch_folder=scratch_dir,
        )


def parse_file_number(file_name: Column) -> Column:
    """Extract the writing task's partition number from a part file name."""
    return F.split_part(file_name, F.lit("-"), F.lit(2)).cast("int")


def count_rows_per_file(stored_df: DataFrame, files: int) -> DataFrame:
    """Return ``file_no`` and ``row_count`` for a table written with ``files``. Unwritten files count as 0."""
    counts_df = (
        stored_df.groupBy(F.col("_metadata.file_name").alias("file_name"))
        .count()
        .select(parse_file_number(F.col("file_name")).alias("file_no"), "count")
    )
    expected_files_df = stored_df.sparkSession.range(files, numPartitions=1).select(
        F.col("id").cast("int").alias("file_no")
    )
    return (
        counts_df.unionByName(expected_files_df, allowMissingColumns=True)
        .groupBy("file_no")
        .agg(sum_or_zero("count").alias("row_count"))
    )


def size_metrics(df: DataFrame) -> list[Column]:
    """Return aggregate expressions for a table's row count and uncompressed size in bytes."""
    size_exprs = [f"{_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(df.columns)}L"]
    for column in df.schema:
        if isinstance(column.dataType, (StringType, BinaryType)):
            size_exprs.append(f"coalesce(octet_length({quoted(column.name)}), 0)")
        elif isinstance(getattr(column.dataType, "elementType", None), NumericType):
            size_exprs.append(
                f"{_FIELD_BYTES}L * coalesce(array_size({quoted(column.name)}), 0)"
            )
        elif isinstance(column.dataType, (ArrayType, MapType, StructType)):
            # A nested value is at most a few times the size of its string representation.
            size_exprs.append(
                f"4L * coalesce(octet_length(string({quoted(column.name)})), 0)"
            )
    return [
        F.expr("count(*) AS _rows"),
        F.expr(f"coalesce(sum({' + '.join(size_exprs)}), 0) AS _bytes"),
    ]


def _to_sized_table(df: DataFrame, observed_metrics: Mapping[str, Any]) -> SizedTable:
    metrics = dict(observed_metrics)
    return SizedTable(df, metrics.pop("_rows"), metrics.pop("_bytes"), metrics)
