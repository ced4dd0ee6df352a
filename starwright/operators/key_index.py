"""An index for point lookups across a long load history without a full table scan.

The index stores a copy of a versioned table's rows in a few *sorted runs*. Each run is sorted by the
key's 64-bit fingerprint and split into files with recorded min/max ranges, then into Parquet pages of a
few dozen rows. A key lookup therefore opens one file per run and decodes one page of fingerprints. The
other columns are read only if the fingerprint is found.

Each load adds a run. Runs of similar size are periodically merged (size-tiered compaction), so both the
number of runs and the write amplification grow logarithmically with the history.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession

from starwright.functions.cells import column, fingerprint, isin_integers
from starwright.operators.bloom import bloom_filter_rows
from starwright.session import default_settings
from starwright.sources.file_ranges import (
    FileStatsIndex,
    write_file_stats,
    read_file_stats,
)
from starwright.sources.files import join_path
from starwright.sources.manifests import commit, generate_unique_name, read_manifest
from starwright.sources.tables import SizedTable, materialize, table_path, write_table
from starwright.sources.versions import read_increments

FILE_ROWS = 1_000_000
PAGE_ROWS = 64
# Limits on the fingerprints collected for file pruning and pushed down as page filters, respectively.
MAX_FILE_LOOKUPS = 1_000_000
MOST_PAGE_LOOKUPS = 16_384

_FINGERPRINT = "_key_fingerprint"
_MIN_ROWS_PER_LOOKUP = 8
_LOOKUPS_PER_SCAN = 256
_RUNS_PER_MERGE = 8
# Without dictionary encoding, pages can be decoded independently. Small row groups keep page indexes short.
_PARQUET_WRITE_OPTIONS = {
    "parquet.page.row.count.limit": str(PAGE_ROWS),
    "parquet.page.size.row.check.min": str(PAGE_ROWS),
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(4 * 1024 * 1024),
}
# Parquet tests pages against each IN-list value only up to this threshold; longer lists use their min/max range.
_PUSHDOWN_CONF = {
    "spark.sql.parquet.pushdown.inFilterThreshold": str(_LOOKUPS_PER_SCAN)
}


@dataclass(frozen=True)
class ScanStats:
    """The index size and upper bounds on what a search read, assuming one full page per lookup."""

    stored_files: int = 0
    stored_rows: int = 0
    files_read: int = 0
    fingerprints_read: int = 0
    rows_read: int = 0


@dataclass(frozen=True)
class KeyIndex:
    """An index on ``keys`` of the versioned ``table`` under ``root``, stored alongside the table.

    Only committed versions are indexed, so a load can safely fail at any point: the next :meth:`update`
    catches up. Versions must be committed in ascending order. Null keys are matched like any other key.
    """

    spark: SparkSession
    root: str
    table: str
    keys: tuple[str, ...]
    file_rows: int = FILE_ROWS

    def update(self, committed_versions: Sequence[int]) -> None:
        """Index any ``committed_versions`` that are not yet indexed, in a single commit."""
        self.prepare(committed_versions)()

    def prepare(self, versions: Sequence[int]) -> Callable[[], object]:
        """Stage an :meth:`update` during a load. Call the returned function once the load has committed."""
        manifest = read_manifest(self.spark, self._path)
        new_versions = [
            version
            for version in versions
            if version > manifest.contents.get("through", -math.inf)
        ]
        if not new_versions:
            return lambda: None
        runs = dict(manifest.contents.get("runs", {}))
        df = read_increments(self.spark, self.root, self.table, new_versions)
        row_count = df.count()
        df = df.withColumn(_FINGERPRINT, fingerprint(self.keys))
        if runs_to_compact := _select_runs_to_compact(runs, row_count):
            df = df.unionByName(self._files(runs_to_compact).read(self.spark))
            row_count += sum(runs.pop(run) for run in runs_to_compact)
        if row_count or not runs:
            runs[self._write_run(df, row_count)] = row_count
        return partial(
            commit, self.spark, manifest, {"through": max(new_versions), "runs": runs}
        )

    def search(self, lookup_keys: SizedTable) -> tuple[SizedTable, ScanStats]:
        """Return the indexed rows that may match ``lookup_keys``, with their ``version``, and scan statistics.

        There are no false negatives, but the caller must compare keys to remove the few false positives.
        If there are too many keys for point lookups, the files are scanned with a Bloom filter built from
        the keys instead.
        """
        all_files = candidate_files = self._files(
            read_manifest(self.spark, self._path).contents["runs"]
        )
        # Cast to the indexed schema, because fingerprints depend on data types as well as values.
        keys_df = lookup_keys.df.select(
            *(
                column(k).try_cast(all_files.schema[k].dataType).alias(k)
                for k in self.keys
            )
        )
        fingerprints = None
        if lookup_keys.row_count <= min(
            all_files.row_count // _MIN_ROWS_PER_LOOKUP, MAX_FILE_LOOKUPS
        ):
            fingerprints = _collect_sorted_distinct(
                keys_df.select(fingerprint(self.keys))
            )
            candidate_files = all_files.covering(_FINGERPRINT, fingerprints)
        if fingerprints is not None and len(fingerprints) <= MOST_PAGE_LOOKUPS:
            with default_settings(self.spark, _PUSHDOWN_CONF):
                hits = _collect_sorted_distinct(
                    self._read_pages(candidate_files, fingerprints)
                    .select(_FINGERPRINT)
                    .distinct()
                )
                matches = materialize(
                    self._read_pages(candidate_files, hits).drop(_FINGERPRINT)
                )
            read_counts = [
                _estimate_rows_read(candidate_files, values)
                for values in (fingerprints, hits)
            ]
        else:
            scanned_df = candidate_files.read(self.spark).drop(_FINGERPRINT)
            matches = materialize(
                bloom_filter_rows(scanned_df, keys_df, fingerprint(self.keys))
            )
            read_counts = [candidate_files.row_count] * 2
        return matches, ScanStats(
            len(all_files.files),
            all_files.row_count,
            len(candidate_files.files),
            *read_counts,
        )

    @property
    def _path(self) -> str:
        return table_path(self.root, f"{self.table}_index")

    def _files(self, runs: Sequence[str]) -> FileStatsIndex:
        return read_file_stats(
            self.spark, *(join_path(self._path, run) for run in runs)
        )

    def _write_run(self, rows: DataFrame, row_count: int) -> str:
        run_name = generate_unique_name("run")
        num_files = max(math.ceil(row_count / self.file_rows), 1)
        sorted_df = rows.repartitionByRange(
            num_files, _FINGERPRINT
        ).sortWithinPartitions(_FINGERPRINT)
        run_table = write_table(
            sorted_df, self._path, run_name, options=_PARQUET_WRITE_OPTIONS
        )
        write_file_stats(run_table.df, join_path(self._path, run_name), [_FINGERPRINT])
        return run_name

    def _read_pages(
        self, files: FileStatsIndex, fingerprints: Sequence[int]
    ) -> DataFrame:
        """Push down each batch of sorted fingerprints into a scan of only the files that may contain them."""
        scans = []
        for start in range(0, max(len(fingerprints), 1), _LOOKUPS_PER_SCAN):
            batch = fingerprints[start : start + _LOOKUPS_PER_SCAN]
            df = files.covering(_FINGERPRINT, batch).read(self.spark)
            scans.append(df.filter(isin_integers(_FINGERPRINT, batch)))
        return reduce(DataFrame.union, scans)


def _collect_sorted_distinct(df: DataFrame) -> list[int]:
    return sorted(set(df.toArrow()[0].to_pylist()))


def _estimate_rows_read(files: FileStatsIndex, fingerprints: Sequence[int]) -> int:
    return sum(
        min(file.row_count, PAGE_ROWS * file.covered(_FINGERPRINT, fingerprints))
        for file in files.files
    )


def _select_runs_to_compact(runs: Mapping[str, int], new_row_count: int) -> list[str]:
    """Return the smallest runs to merge with the new rows, or an empty list if too few qualify.

    No existing run may make up more than half of a merge, so a row's run at least doubles in size with
    each rewrite. A small load never rewrites more than one eighth of a long history.
    """
    runs_by_size = sorted(runs, key=runs.get)
    row_budget = max(
        2 * _RUNS_PER_MERGE * new_row_count, sum(runs.values()) // _RUNS_PER_MERGE
    )
    running_totals = enumerate(accumulate(runs[run] for run in runs_by_size), 1)
    valid_run_counts = [
        n
        for n, total in running_totals
        if total <= row_budget
        and 2 * runs[runs_by_size[n - 1]] <= total + new_row_count
    ]
    return (
        runs_by_size[: valid_run_counts[-1]]
        if valid_run_counts and valid_run_counts[-1] + 1 >= _RUNS_PER_MERGE
        else []
    )
