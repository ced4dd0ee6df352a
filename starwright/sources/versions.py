"""Versioned tables, with one ``version=N`` directory per load.

Parquet files cannot be updated in place. A load that merges into a table therefore reads the
earlier committed versions and overwrites only its own directory, so loads are idempotent and
readers never see a partial write. Each version holds the rows appended by its load
(:func:`read_increments`). Tables that every load rewrites in full (:func:`write_snapshot`) rotate
through three ``slot=N`` directories instead, so superseded versions do not accumulate.

Appended rows may also be stored in multi-version directories, after :func:`write_versions` or a
compaction. The table's manifest lists those directories and their versions, which are then final.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from starwright.functions.cells import columns, isin_integers
from starwright.session import default_settings
from starwright.sources.file_ranges import write_file_stats, read_file_stats
from starwright.sources.files import (
    join_path,
    get_listing_settings,
    glob_paths,
    path_exists,
    read_text,
    write_text,
)
from starwright.sources.manifests import (
    Manifest,
    commit,
    generate_unique_name,
    read_manifest,
)
from starwright.sources.tables import SizedTable, read_table, table_path, write_table

VERSION_COLUMN = "version"

_VERSION_PARTITION_COLUMN = "of_version"
_SNAPSHOT_SLOTS = ("slot=0", "slot=1", "slot=2")
_VERSION_FILE = "_VERSION"


@dataclass(frozen=True)
class VersionListing:
    """A table's committed versions: ``final`` in the manifest's directories, or ``loose`` in their own."""

    spark: SparkSession
    manifest: Manifest

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> VersionListing:
        """Return the listing for the table at ``path``, as of its latest manifest."""
        return cls(spark, read_manifest(spark, path))

    @cached_property
    def loose(self) -> Sequence[int]:
        """The committed versions stored in their own directories. Superseded directories are not checked."""
        version_dirs = glob_paths(
            self.spark, join_path(self.manifest.root, f"{VERSION_COLUMN}=*")
        )
        success_markers = {
            int(folder.rpartition("=")[2]): join_path(folder, "_SUCCESS")
            for folder in version_dirs
        }
        unlisted_versions = success_markers.keys() - self.final
        return [
            version
            for version in unlisted_versions
            if path_exists(self.spark, success_markers[version])
        ]

    @property
    def folders(self) -> Sequence[str]:
        """The names of the multi-version directories listed in the manifest."""
        return self.manifest.contents.get("folders", ())

    @property
    def final(self) -> Sequence[int]:
        """The versions stored in the multi-version directories."""
        return [
            version
            for span in self.manifest.contents.get("spans", ())
            for version in range(*span)
        ]

    def read_loose(
        self, versions: Iterable[int], schema: StructType | None = None
    ) -> DataFrame:
        """Read the given versions from their ``version=N`` directories."""
        reader = self.spark.read
        paths = [
            join_path(self.manifest.root, f"{VERSION_COLUMN}={v}") for v in versions
        ]
        if schema is not None:
            reader = reader.schema(
                StructType([*schema, StructField(VERSION_COLUMN, IntegerType())])
            )
        if paths:
            reader = reader.option("basePath", self.manifest.root)
        with default_settings(self.spark, get_listing_settings(self.spark)):
            return reader.parquet(*sorted(paths))

    def read_final(self, versions: set[int]) -> DataFrame:
        """Read the given final versions, skipping files whose min/max range includes none of them."""
        file_stats = read_file_stats(
            self.spark,
            *(join_path(self.manifest.root, folder) for folder in self.folders),
        )
        df = file_stats.covering(VERSION_COLUMN, versions).read(self.spark)
        return (
            df
            if versions >= set(self.final)
            else df.filter(isin_integers(VERSION_COLUMN, versions))
        )

    def take_over(
        self, folder: str, versions: Iterable[int], superseded: Iterable[str] = ()
    ) -> None:
        """Commit ``folder`` to the manifest, replacing the ``superseded`` directories.

        It must already have file statistics, and hold ``versions`` and all rows of the directories it replaces.
        """
        folders = sorted({*self.folders, folder}.difference(superseded))
        final_versions = {*self.final, *versions}
        successors = {version + 1 for version in final_versions}
        spans = zip(
            sorted(final_versions - successors), sorted(successors - final_versions)
        )
        commit(self.spark, self.manifest, {"folders": folders, "spans": list(spans)})


def write_version(df: DataFrame, root: str, name: str, version: int) -> SizedTable:
    """Write one version of a table, overwriting any previous attempt."""
    return write_table(df, table_path(root, name), f"{VERSION_COLUMN}={version}")


def write_versions(df: DataFrame, root: str, name: str) -> list[int]:
    """Write multiple versions in one pass, each to separate files, and return the newly added versions.

    ``df`` must have a ``version`` column. Rows of already committed versions are skipped, and the
    rest are committed atomically. Large versions are rebalanced across several tasks.
    """
    spark = df.sparkSession
    path = table_path(root, name)
    folder = generate_unique_name("loads")
    listing = VersionListing.of(spark, path)
    if committed_versions := [*listing.final, *listing.loose]:
        df = df.filter(~isin_integers(VERSION_COLUMN, committed_versions))
        if df.isEmpty():
            return []
    rebalanced_df = df.hint("rebalance", VERSION_COLUMN).withColumn(
        _VERSION_PARTITION_COLUMN, F.col(VERSION_COLUMN)
    )
    with default_settings(spark, get_listing_settings(spark)):
        table = write_table(
            rebalanced_df, path, folder, partition_by=[_VERSION_PARTITION_COLUMN]
        )
    write_file_stats(
        table.df,
        join_path(path, folder),
        [VERSION_COLUMN],
        partition_by=[_VERSION_PARTITION_COLUMN],
    )
    new_versions = sorted(
        {
            file.ranges[VERSION_COLUMN][0]
            for file in read_file_stats(spark, join_path(path, folder)).files
        }
    )
    listing.take_over(folder, new_versions)
    return new_versions


def list_committed_versions(spark: SparkSession, root: str, name: str) -> list[int]:
    """Return the versions that were fully written, in ascending order."""
    listing = VersionListing.of(spark, table_path(root, name))
    return sorted([*listing.final, *listing.loose])


def is_committed(version: int, committed_versions: Sequence[int]) -> bool:
    """Return whether ``version`` is in ``committed_versions``, which must be in ascending order.

    Raises ``ValueError`` for an out-of-order version: one that is uncommitted but older than the latest.
    """
    if (
        committed_versions
        and version < committed_versions[-1]
        and version not in committed_versions
    ):
        raise ValueError(f"load {version} cannot follow load {committed_versions[-1]}")
    return version in committed_versions


def write_snapshot(df: DataFrame, root: str, name: str, version: int) -> SizedTable:
    """Write a full table snapshot, overwriting a previous attempt at this version or else the oldest slot.

    The two previous versions are retained for the load that reads them and for in-flight readers.
    """
    spark = df.sparkSession
    path = table_path(root, name)
    slot_versions = _read_slot_versions(spark, path)
    slot = min(
        slot_versions,
        key=lambda slot: (slot_versions[slot] != version, slot_versions[slot]),
    )
    marker_path = join_path(path, slot, _VERSION_FILE)
    write_text(spark, marker_path, "")
    table = write_table(df, path, slot)
    write_text(spark, marker_path, f"{version}\n")
    return table


def list_snapshot_versions(spark: SparkSession, root: str, name: str) -> list[int]:
    """Return the committed versions still retained by :func:`write_snapshot`, in ascending order."""
    return sorted(
        v for v in _read_slot_versions(spark, table_path(root, name)).values() if v >= 0
    )


def read_snapshot(
    spark: SparkSession, root: str, name: str, before: int | None = None
) -> DataFrame | None:
    """Read the latest committed snapshot (earlier than ``before``, if given), or return None if there is none."""
    path = table_path(root, name)
    slot_by_version = {
        version: slot for slot, version in _read_slot_versions(spark, path).items()
    }
    latest_version = max(
        (version for version in slot_by_version if before is None or version < before),
        default=-1,
    )
    return (
        None
        if latest_version < 0
        else read_table(spark, path, slot_by_version[latest_version])
    )


def read_increments(
    spark: SparkSession,
    root: str,
    name: str,
    versions: Sequence[int] | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Read the rows of the given versions, or of all committed versions, with a ``version`` column.

    If ``schema`` is given, a table with no versions yet is read as an empty DataFrame.
    """
    listing = VersionListing.of(spark, table_path(root, name))
    requested_versions = (
        {*listing.final, *listing.loose} if versions is None else set(versions)
    )
    loose_versions = requested_versions.difference(listing.final)
    if not listing.folders or (loose_versions and loose_versions == requested_versions):
        if not loose_versions and schema is None:
            raise FileNotFoundError(
                f"no finished version under {listing.manifest.root}"
            )
        return listing.read_loose(loose_versions, schema)
    df = listing.read_final(requested_versions - loose_versions)
    if schema is not None:
        df = df.select(*columns(schema.names), VERSION_COLUMN)
    return (
        df.unionByName(listing.read_loose(loose_versions, schema))
        if loose_versions
        else df
    )


def _read_slot_versions(spark: SparkSession, path: str) -> dict[str, int]:
    """Map each slot to its version, or to -1 if it is empty or its write did not complete."""
    markers = {
        slot: read_text(spark, join_path(path, slot, _VERSION_FILE)) or ""
        for slot in _SNAPSHOT_SLOTS
    }
    return {
        slot: int(text) if text.endswith("\n") else -1 for slot, text in markers.items()
    }
