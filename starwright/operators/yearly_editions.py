"""Incrementally replace one year of a published star schema without blocking readers.

The fact table is stored as one part per year. An edition that replaces a year writes only that year's facts
and any new dimension members they reference. Its manifest lists these parts along with the previous edition's
other parts, which are shared rather than copied. Each part's max key is recorded, so no other year is scanned.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions.cells import column
from starwright.operators.publishing import PublishedStar
from starwright.operators.schema import apply_schema
from starwright.operators.star import Star, key_facts, join_listed_dimensions
from starwright.operators.star_changes import PublishCheck
from starwright.operators.yearly_star import (
    YEAR_PARTITION_COLUMN,
    validate_year,
    year_partition_value,
    min_surrogate_keys,
    derive_new_members,
)
from starwright.session import run_concurrently
from starwright.sources.files import join_path
from starwright.sources.manifests import Manifest
from starwright.sources.parts import TablePart, MultipartTable, parse_multipart_tables
from starwright.sources.scratch import scratch_scope
from starwright.sources.tables import SizedTable, size_metrics, write_table


@dataclass(frozen=True)
class YearPartitionedEditions:
    """Editions of a ``published`` star that share year partitions. Non-four-digit years go in one partition."""

    published: PublishedStar
    year_column: str

    def publish_copy(self, star: Star) -> Star:
        """Publish another star's rows unchanged, partitioned by year."""
        return self.published.publish_parts(
            lambda _, edition_dir: self._divide(star, edition_dir)
        )

    def replace_year(
        self, year: str, staged: SizedTable, checks: Sequence[PublishCheck] = ()
    ) -> Star:
        """Publish an edition in which the facts in ``staged`` replace those of the given year.

        Keys are assigned as in :meth:`YearPartitionedStar.replace_year`. Empty input deletes the year; rows
        from another year raise an error. Columns found in only the old or only the new facts are null in the
        others. Nothing changes if the write is interrupted, a check fails, or another writer publishes first.
        An unpartitioned edition, such as one from a full rebuild, is partitioned once as part of the write.
        """
        validate_year(year)
        if not staged.df.filter(
            year_partition_value(column(self.year_column)) != year
        ).isEmpty():
            raise ValueError(f"some of the rows are not of the year {year}")
        with scratch_scope():
            return self.published.publish_parts(
                partial(self._reissue, year, staged), gates=checks
            )

    def _reissue(
        self, year: str, staged: SizedTable, base_manifest: Manifest, edition_dir: str
    ) -> dict[str, MultipartTable]:
        spark = self.published.spark
        model = self.published.model
        root = self.published.root
        tables = parse_multipart_tables(base_manifest.contents) or self._divide(
            self.published.open(base_manifest.number), edition_dir
        )
        key_lookups = {
            d.table: min_surrogate_keys(tables[d.table].open(spark, root).df, d)
            for d in model.dimensions
        }
        matched = join_listed_dimensions(model, staged, key_lookups)
        output_dir = join_path(edition_dir, "reissued")
        for dimension in (d for d in model.dimensions if d.derived):
            name = dimension.table
            new_members = derive_new_members(
                matched.df, key_lookups[name], dimension, tables[name].next_key()
            )
            tables[name] = self._extend(
                tables[name], new_members.df, join_path(output_dir, name), dimension.key
            )
            key_lookups[name] = key_lookups[name].plus(new_members)

        name = model.fact_table
        retained_facts = tables[name].with_parts(
            part for part in tables[name].parts if part.label != year
        )
        new_facts_df = key_facts(model, matched, key_lookups, retained_facts.next_key())
        return tables | {
            name: self._extend(
                retained_facts,
                new_facts_df,
                join_path(output_dir, name),
                model.fact_key,
                year,
            )
        }

    def _divide(self, star: Star, edition_dir: str) -> dict[str, MultipartTable]:
        model = self.published.model
        writers = {
            model.fact_table: partial(self._write_years, star.facts, edition_dir)
        }
        for dimension in model.dimensions:
            members_df = star.dimensions[dimension.table].df
            path = join_path(edition_dir, dimension.table)
            empty_table = MultipartTable(members_df.schema, ())
            writers[dimension.table] = partial(
                self._extend, empty_table, members_df, path, dimension.key
            )
        return dict(
            zip(writers, run_concurrently(self.published.spark, *writers.values()))
        )

    def _write_years(self, facts_df: DataFrame, edition_dir: str) -> MultipartTable:
        """Write the facts partitioned by year. Each task writes its own rows, so a large year causes no skew."""
        model = self.published.model
        edition_path = join_path(self.published.root, edition_dir)
        with_partition_df = facts_df.withColumn(
            YEAR_PARTITION_COLUMN, year_partition_value(column(self.year_column))
        )
        written_df = write_table(
            with_partition_df,
            edition_path,
            model.fact_table,
            partition_by=[YEAR_PARTITION_COLUMN],
        ).df
        # Safe to collect: there are at most 10,001 partition values.
        partition_stats = (
            written_df.groupBy(YEAR_PARTITION_COLUMN)
            .agg(*size_metrics(facts_df), F.max(column(model.fact_key)))
            .collect()
        )
        prefix = join_path(edition_dir, model.fact_table, YEAR_PARTITION_COLUMN)
        parts = tuple(
            TablePart(f"{prefix}={year}", *stats, year)
            for year, *stats in sorted(partition_stats)
        )
        return MultipartTable(facts_df.drop(YEAR_PARTITION_COLUMN).schema, parts)

    def _extend(
        self,
        table: MultipartTable,
        df: DataFrame,
        path: str,
        key: str,
        label: str | None = None,
    ) -> MultipartTable:
        """Cast the rows to the table's column types and write them as a new part of the table."""
        parent_dir, _, name = join_path(self.published.root, path).rpartition("/")
        metrics = {"highest_key": F.max(column(key))}
        written = write_table(
            apply_schema(df, table.schema), parent_dir, name, metrics=metrics
        )
        part = TablePart(
            path,
            written.row_count,
            written.byte_count,
            written.metrics["highest_key"],
            label,
        )
        return MultipartTable(written.df.schema, ()).with_parts([*table.parts, part])
