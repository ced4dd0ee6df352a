"""Atomic, versioned publishing of a star schema without blocking readers."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence, Set
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starwright.operators.quality import QualityCheckError, report_row_checks
from starwright.operators.schema import create_literal_df
from starwright.operators.star import (
    Star,
    StarModel,
    build_star,
    open_star,
    open_star_from_folders,
)
from starwright.operators.star_changes import PublishCheck
from starwright.session import run_concurrently
from starwright.sources.files import join_path, glob_paths, path_exists
from starwright.sources.manifests import (
    Manifest,
    commit,
    generate_unique_name,
    read_manifest,
)
from starwright.sources.parts import MultipartTable, parse_multipart_tables
from starwright.sources.tables import SizedTable, table_path, write_table

log = logging.getLogger(__name__)

_EDITION = "edition"


@dataclass(frozen=True)
class PublishedStar:
    """A versioned star schema under ``root``. Each version (edition) writes only to its own folder.

    A single manifest commit makes all tables of an edition visible atomically. :func:`open_star` needs
    only the root, is never blocked and returns an immutable snapshot. A write that is interrupted or
    fails validation is never visible, and the next write starts from scratch. This class never deletes
    data: :meth:`expired_folders` lists what a retention job can safely remove.
    """

    spark: SparkSession
    model: StarModel
    root: str

    def exists(self) -> bool:
        """Return whether any edition has been published."""
        return read_manifest(self.spark, self.root).number > 0

    def publish(
        self,
        write_fn: Callable[[str], Star],
        *,
        strict: bool = False,
        gates: Sequence[PublishCheck] = (),
    ) -> Star:
        """Call ``write_fn`` with a new folder, validate the star it writes and commit it as the current edition.

        Each table's row count is logged. Raises without publishing if ``strict`` is set and a table is
        empty, or if any check in ``gates`` fails. Each check receives the current star and the new one.
        """
        base, folder = self._begin()
        star = write_fn(join_path(self.root, folder))
        return self._release(base, star, {"folder": folder}, strict, gates)

    def publish_parts(
        self,
        write_fn: Callable[[Manifest, str], Mapping[str, MultipartTable]],
        *,
        strict: bool = False,
        gates: Sequence[PublishCheck] = (),
    ) -> Star:
        """Like :meth:`publish`, but the new edition may reuse parts from earlier editions.

        ``write_fn`` receives the current manifest and the name of a new folder under the root. It writes
        new data to that folder and returns all parts of each table.
        """
        base, folder = self._begin()
        tables = write_fn(base, folder)
        star = open_star_from_folders(self.spark, self.model, self.root, tables)
        tables_json = {name: table.to_json() for name, table in tables.items()}
        return self._release(
            base, star, {"folder": folder, "tables": tables_json}, strict, gates
        )

    def publish_copy(self, star: Star) -> Star:
        """Publish an unmodified copy of another star, including rows with invalid keys."""

        def write_copy(folder: str) -> Star:
            writes = {
                name: partial(write_table, df, folder, name)
                for name, df in star.tables().items()
            }
            written_tables = dict(
                zip(writes, run_concurrently(self.spark, *writes.values()))
            )
            return Star(
                self.model, written_tables.pop(self.model.fact_table).df, written_tables
            )

        return self.publish(write_copy)

    def restore(self, edition: int) -> Star:
        """Roll back to an earlier edition by committing it under a new number. No data is copied."""
        base = read_manifest(self.spark, self.root)
        star = self.open(edition)
        self._commit(base, read_manifest(self.spark, self.root, edition).contents)
        return star

    def open(self, edition: int | None = None) -> Star:
        """Open the given edition, or the current one by default."""
        return open_star(self.spark, self.model, self.root, edition=edition)

    def editions(self) -> DataFrame:
        """Return the publish history: ``edition``, ``published_at``, ``folder`` and per-table ``rows``."""
        records = [
            {"edition": manifest.number, **manifest.contents}
            for manifest in self._manifests()
        ]
        schema = "edition int, published_at timestamp, folder string, rows map<string, bigint>"
        return create_literal_df(self.spark, records, schema)

    def expired_folders(self, keep: int = 2) -> list[str]:
        """List the folders of aborted writes and of all but the latest ``keep`` editions.

        Excludes writes that may still be in progress and parts referenced by a retained edition.
        """
        if keep < 1:
            raise ValueError("the current edition must be kept")
        manifests = self._manifests()
        retained = {
            folder
            for manifest in manifests[-keep:]
            for folder in _manifest_folders(manifest)
        }
        paths = glob_paths(self.spark, join_path(self.root, f"{_EDITION}-*-*"))
        folder_names = {path: path.rpartition("/")[2] for path in paths}
        candidates = {
            path: name
            for path, name in folder_names.items()
            if int(name.split("-")[1]) <= len(manifests)
        }
        return [
            folder
            for path, name in candidates.items()
            for folder in self._unneeded(path, name, retained)
        ]

    def _unneeded(
        self, path: str, relative_path: str, retained: Set[str]
    ) -> Iterator[str]:
        """Yield the topmost folders at or below ``path`` that are not retained and contain no retained folder."""
        if relative_path in retained:
            return
        if any(folder.startswith(f"{relative_path}/") for folder in retained):
            for child in glob_paths(self.spark, join_path(path, "[^_.]*")):
                yield from self._unneeded(
                    child, join_path(relative_path, child.rpartition("/")[2]), retained
                )
        else:
            yield path

    def _begin(self) -> tuple[Manifest, str]:
        """Return the base manifest and a unique folder name for a new edition."""
        if path_exists(self.spark, table_path(self.root, self.model.fact_table)):
            raise FileExistsError(
                f"{self.root} holds a star stored in place, which would go stale unseen"
            )
        base = read_manifest(self.spark, self.root)
        return base, generate_unique_name(f"{_EDITION}-{base.number + 1}")

    def _release(
        self,
        base: Manifest,
        star: Star,
        place: Mapping,
        strict: bool,
        gates: Sequence[PublishCheck],
    ) -> Star:
        row_counts = report_row_checks(star.tables(), strict=strict)
        current_star = self.open(base.number) if gates and base.number else None
        if failures := [
            failure for check in gates for failure in check(current_star, star)
        ]:
            raise QualityCheckError(
                f"{place['folder']} is not published: {'; '.join(failures)}"
            )
        sizes = {
            name: [table.row_count, table.byte_count]
            for name, table in star.dimensions.items()
        }
        self._commit(base, {**place, "rows": row_counts, "sizes": sizes})
        return star

    def _manifests(self) -> list[Manifest]:
        latest_edition = read_manifest(self.spark, self.root).number
        return [
            read_manifest(self.spark, self.root, edition)
            for edition in range(1, latest_edition + 1)
        ]

    def _commit(self, base: Manifest, contents: Mapping) -> None:
        now = datetime.now(timezone.utc).isoformat(timespec="seconds")
        manifest = commit(self.spark, base, {**contents, "published_at": now})
        log.info("published edition %d of %s", manifest.number, self.root)


def store_star(
    model: StarModel,
    staged: SizedTable,
    reference_dfs: Mapping[str, DataFrame],
    root: str,
    *,
    publish: bool = False,
    strict: bool = False,
    gates: Sequence[PublishCheck] = (),
) -> Star:
    """Run :func:`build_star`, publishing a new edition if ``publish`` is set or ``root`` already has editions.

    The edition is not published if ``strict`` is set and a table is empty, or if any check in ``gates``
    fails. ``gates`` requires publishing, as an in-place build overwrites the old star before checks can run.
    """
    published_star = PublishedStar(staged.df.sparkSession, model, root)
    build_fn = partial(build_star, model, staged, reference_dfs)
    if publish or published_star.exists():
        return published_star.publish(build_fn, strict=strict, gates=gates)
    if gates:
        raise ValueError("gates can hold back only a star that is published")
    return build_fn(root)


def _manifest_folders(manifest: Manifest) -> list[str]:
    """Return the folders that the manifest references, relative to the root."""
    if tables := parse_multipart_tables(manifest.contents):
        return [part.path for table in tables.values() for part in table.parts]
    return [manifest.contents["folder"]]
