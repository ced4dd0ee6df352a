"""Small-file compaction for the versioned tables of :mod:`starwright.sources.versions`."""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.cells import columns
from starwright.sources.file_ranges import write_file_stats, read_file_stats
from starwright.sources.files import join_path
from starwright.sources.manifests import generate_unique_name
from starwright.sources.tables import ONE_FILE_PER_TASK, table_path, write_table
from starwright.sources.versions import VERSION_COLUMN, VersionListing

log = logging.getLogger(__name__)

TARGET_ROWS_PER_FILE = 1_000_000
MIN_FILES = 8
LOADS_PER_COMPACTION = 20


@dataclass(frozen=True)
class CompactionResult:
    """The number of non-empty active files before and after a compaction, and the rows rewritten."""

    files_before: int
    files_after: int
    rewritten_rows: int


class _VersionStats(NamedTuple):
    files: int
    rows: int


def compact(
    spark: SparkSession,
    root: str,
    name: str,
    versions: Iterable[int] | None = None,
    *,
    file_rows: int = TARGET_ROWS_PER_FILE,
    least_files: int = MIN_FILES,
) -> CompactionResult:
    """Compact small files into files of up to about ``file_rows`` rows, range-partitioned by version.

    A directory is rewritten if its files average less than half the target size, so the cost scales with
    recently loaded data. For small tables, the target is capped at ``1 / least_files`` of the rows, so
    reads of specific versions can still skip files. ``versions`` lists the committed versions that are
    final (all by default); no others are compacted.

    The new files replace the old ones in a single commit. The old files are retained for in-flight
    readers, but new readers neither list nor open them. An interrupted compaction is never visible,
    and compaction is a no-op when there is nothing to gain.
    """
    path = table_path(root, name)
    listing = VersionListing.of(spark, path)
    eligible_versions = (
        listing.loose if versions is None else set(listing.loose).intersection(versions)
    )
    version_stats = _collect_version_stats(listing, eligible_versions)
    file_indexes = {
        folder: read_file_stats(spark, join_path(path, folder))
        for folder in listing.folders
    }
    sizes = version_stats | {
        folder: _VersionStats(len(index.files), index.row_count)
        for folder, index in file_indexes.items()
    }
    total_rows = sum(size.rows for size in sizes.values())
    file_rows = min(file_rows, total_rows // least_files + 1)
    candidates = {
        key: size
        for key, size in sizes.items()
        if 2 * size.rows < max(size.files, 1) * file_rows
    }
    files_before = sum(size.files for size in sizes.values())
    candidate_files = sum(size.files for size in candidates.values())
    candidate_rows = sum(size.rows for size in candidates.values())
    target_files = max(math.ceil(candidate_rows / file_rows), 1)
    if max(candidate_files, len(candidates)) <= target_files:
        return _log_compaction(name, CompactionResult(files_before, files_before, 0))

    merged_versions = candidates.keys() & version_stats.keys()
    merged_folders = candidates.keys() & file_indexes.keys()
    source_dfs = [file_indexes[folder].read(spark) for folder in merged_folders]
    source_dfs += [listing.read_loose(merged_versions)] if merged_versions else []
    folder = _write_range_partitioned(
        reduce(DataFrame.unionByName, source_dfs), path, target_files
    )
    listing.take_over(folder, merged_versions, merged_folders)
    files_written = len(read_file_stats(spark, join_path(path, folder)).files)
    return _log_compaction(
        name,
        CompactionResult(
            files_before, files_before - candidate_files + files_written, candidate_rows
        ),
    )


def is_compaction_due(load_count: int) -> bool:
    """Return whether auto-compaction should run after ``load_count`` loads."""
    return load_count % LOADS_PER_COMPACTION == 0


def _collect_version_stats(
    listing: VersionListing, versions: Iterable[int]
) -> dict[int, _VersionStats]:
    """Return the file and row counts of each uncompacted version, read from the Parquet footers."""
    sizes = dict.fromkeys(versions, _VersionStats(0, 0))
    if sizes:
        rows_per_file = (
            listing.read_loose(sizes)
            .groupBy(VERSION_COLUMN, "_metadata.file_path")
            .count()
        )
        version_counts = (
            rows_per_file.groupBy(VERSION_COLUMN)
            .agg(F.count("*"), F.sum("count"))
            .collect()
        )
        sizes |= {version: _VersionStats(*size) for version, *size in version_counts}
    return sizes


def _write_range_partitioned(rows: DataFrame, path: str, files: int) -> str:
    """Write rows range-partitioned by version and row hash, so a large version can span several files."""
    folder = generate_unique_name("merged")
    partitioned_df = rows.repartitionByRange(
        files, VERSION_COLUMN, F.xxhash64(*columns(rows.columns))
    )
    table = write_table(
        partitioned_df.sortWithinPartitions(VERSION_COLUMN),
        path,
        folder,
        options=ONE_FILE_PER_TASK,
    )
    write_file_stats(table.df, join_path(path, folder), [VERSION_COLUMN])
    return folder


def _log_compaction(name: str, result: CompactionResult) -> CompactionResult:
    log.info("%s: %s", name, result)
    return result
