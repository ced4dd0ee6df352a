"""Multi-column clustering into evenly sized files, for data skipping on any clustering column.

Rows are range-partitioned into strips by the first column, each strip into tiles by the second, and
so on, with one file per tile. Like Z-ordering, this keeps each file's min/max range narrow in every
column. But a Z-order curve split at equal row counts jumps between quadrants within a file, whereas
tiles never overlap: with two columns and n files, a value that is not on a partition boundary is
covered by about sqrt(n) files.

Boundaries are chosen by rank rather than by value, with a random tiebreaker for equal values. Files
are therefore evenly sized regardless of skew, even if all rows are duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.cells import column, columns
from starwright.operators.lookup import with_random_number
from starwright.operators.numbering import range_bounds_at_ranks
from starwright.sources.file_ranges import (
    FileStatsIndex,
    write_file_stats,
    read_file_stats,
)
from starwright.sources.scratch import scratch_scope
from starwright.sources.tables import (
    ONE_FILE_PER_TASK,
    parse_file_number,
    materialize,
    table_path,
    write_table,
)

# Gives file sizes a standard error of 1.6%. A table with fewer rows per file is split exactly.
SAMPLE_ROWS_PER_FILE = 4_000

_FILE, _DRAW = "_file", "_draw"


@dataclass(frozen=True)
class ClusteredTable:
    """A table written by :func:`write_clustered`."""

    spark: SparkSession
    stored: FileStatsIndex

    @classmethod
    def open(cls, spark: SparkSession, root: str, name: str) -> ClusteredTable:
        """Load the table's file statistics, which do not exist if the write did not finish."""
        return cls(spark, read_file_stats(spark, table_path(root, name)))

    def read(self, **filters: int) -> DataFrame:
        """Read the rows matching equality ``filters`` on clustering columns, skipping files that cannot match."""
        file_index, predicate = self.stored, F.lit(True)
        for name, value in filters.items():
            file_index = file_index.covering(name, [value])
            predicate = predicate & (column(name) == value)
        return file_index.read(self.spark).filter(predicate)

    def with_file_numbers(self) -> DataFrame:
        """Return all rows with ``file_no``, the 0-based number of the file that contains each row."""
        return self.read().withColumn(
            "file_no", parse_file_number(F.col("_metadata.file_name"))
        )


def write_clustered(
    df: DataFrame, root: str, name: str, cluster_by: Sequence[str], num_files: int
) -> ClusteredTable:
    """Overwrite the table with ``df`` in ``num_files`` files, clustered by the integer columns ``cluster_by``.

    Range boundaries come from a sample that stays distributed; the full table is shuffled once. Nulls
    sort last. Rows are also sorted within each file to enable Parquet page skipping.
    """
    if num_files < 1 or not cluster_by:
        raise ValueError("clustering needs at least one file and one column")
    with scratch_scope():
        assigned_df = with_random_number(df, _DRAW).withColumn(_FILE, F.lit(0))
        fraction = min(
            1.0, SAMPLE_ROWS_PER_FILE * num_files / max(assigned_df.count(), 1)
        )
        sample = materialize(
            assigned_df.select(*columns(cluster_by), _DRAW, _FILE).sample(
                fraction, seed=0
            )
        )
        range_starts = [0]
        for level in range(len(cluster_by)):
            range_starts = _split_file_ranges(
                range_starts, num_files, len(cluster_by) - level
            )
            ranks = [
                -(-start * sample.row_count // num_files) for start in range_starts[1:]
            ]
            bounds = range_bounds_at_ranks(
                sample, [_FILE, *cluster_by[level:], _DRAW], ranks
            )
            assigned_df, sample_df = (
                _assign_subrange(bounds.assign(table), range_starts)
                for table in (assigned_df, sample.df)
            )
            sample = sample.derive(sample_df)
        clustered_df = (
            assigned_df.repartitionById(num_files, _FILE)
            .drop(_FILE, _DRAW)
            .sortWithinPartitions(*columns(cluster_by))
        )
        stored = write_table(clustered_df, root, name, options=ONE_FILE_PER_TASK)
    write_file_stats(stored.df, table_path(root, name), cluster_by)
    return ClusteredTable.open(df.sparkSession, root, name)


def _split_file_ranges(
    range_starts: list[int], num_files: int, remaining_levels: int
) -> list[int]:
    """Split each range of file numbers with the same fan-out as later levels, and return the new range starts."""
    subrange_starts = []
    for start, end in pairwise([*range_starts, num_files]):
        num_splits = round((end - start) ** (1 / remaining_levels))
        subrange_starts += [
            start + (end - start) * i // num_splits for i in range(num_splits)
        ]
    return subrange_starts


def _assign_subrange(assigned_df: DataFrame, range_starts: list[int]) -> DataFrame:
    """Set each row's file number to the start of its subrange.

    A row that sorts before all sampled rows of its parent range still stays in that range.
    """
    subrange_start = F.expr(f"array({', '.join(map(str, range_starts))})[_range]")
    return assigned_df.withColumn(_FILE, F.greatest(F.col(_FILE), subrange_start)).drop(
        "_range"
    )
