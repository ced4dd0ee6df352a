"""Per-file min/max statistics for data skipping in Parquet directories.

Spark skips row groups based on their statistics, but only after listing and opening every file. This
index lets a reader prune files up front and pass Spark only the ones it needs.
"""

from __future__ import annotations

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starwright.functions.cells import column
from starwright.session import default_settings
from starwright.sources.files import (
    join_path,
    get_listing_settings,
    read_text,
    write_text,
)

_FILE_STATS_NAME = "_FILES"


@dataclass(frozen=True)
class FileStats:
    """A file's path, row count, and min/max non-null values for selected integer columns."""

    path: str
    row_count: int
    ranges: Mapping[str, Sequence[int | None]]

    def covered(self, name: str, sorted_values: Sequence[int]) -> int:
        """Count the ``sorted_values`` that fall within the file's min/max range for column ``name``."""
        min_value, max_value = self.ranges[name]
        return (
            0
            if min_value is None
            else bisect_right(sorted_values, max_value)
            - bisect_left(sorted_values, min_value)
        )


@dataclass(frozen=True)
class FileStatsIndex:
    """Statistics for a set of files that share a schema."""

    files: Sequence[FileStats]
    schema: StructType

    @property
    def row_count(self) -> int:
        """The total row count across all files."""
        return sum(file.row_count for file in self.files)

    def covering(self, name: str, values: Iterable[int]) -> FileStatsIndex:
        """Return an index pruned to the files that may contain any of ``values`` in column ``name``."""
        sorted_values = sorted(values)
        return FileStatsIndex(
            [file for file in self.files if file.covered(name, sorted_values)],
            self.schema,
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read only the indexed files, without listing any directory."""
        with default_settings(spark, get_listing_settings(spark)):
            return spark.read.schema(self.schema).parquet(
                *(file.path for file in self.files)
            )


def write_file_stats(
    table_df: DataFrame,
    folder: str,
    stats_columns: Sequence[str],
    partition_by: Sequence[str] = (),
) -> None:
    """Write per-file statistics for the table just written to ``folder``, scanning only ``stats_columns``."""
    min_max_exprs = [
        F.array(F.min(column(name)), F.max(column(name))) for name in stats_columns
    ]
    stats_rows = (
        table_df.groupBy("_metadata.file_path")
        .agg(F.count("*"), *min_max_exprs)
        .collect()
    )
    files = [
        [
            "/".join(path.split("/")[-1 - len(partition_by) :]),
            row_count,
            dict(zip(stats_columns, bounds)),
        ]
        for path, row_count, *bounds in stats_rows
    ]
    metadata = {
        "schema": table_df.drop(*partition_by).schema.jsonValue(),
        "files": sorted(files),
    }
    write_text(
        table_df.sparkSession, join_path(folder, _FILE_STATS_NAME), json.dumps(metadata)
    )


def read_file_stats(spark: SparkSession, *folders: str) -> FileStatsIndex:
    """Load the statistics written by :func:`write_file_stats`, sorted by file name within each directory."""
    files, schema = [], StructType()
    for folder in folders:
        text = read_text(spark, join_path(folder, _FILE_STATS_NAME))
        if text is None:
            raise FileNotFoundError(f"no finished write under {folder}")
        metadata = json.loads(text)
        files += [
            FileStats(join_path(folder, name), *stats)
            for name, *stats in metadata["files"]
        ]
        schema = StructType.fromJson(metadata["schema"])
    return FileStatsIndex(files, schema)
