"""A star schema whose fact table is partitioned by year, so each year can be overwritten independently."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.cells import column
from starwright.operators.lookup import lookup
from starwright.operators.star import (
    Dimension,
    Star,
    StarModel,
    derive_members,
    is_complete,
    key_facts,
    assign_surrogate_keys,
    join_listed_dimensions,
    open_star,
    replacing_star,
)
from starwright.session import run_concurrently
from starwright.sources.files import join_path, glob_paths, read_text, write_text
from starwright.sources.scratch import scratch_scope
from starwright.sources.tables import (
    SizedTable,
    materialize,
    read_table,
    table_path,
    write_table,
)

YEAR_PARTITION_COLUMN = "year_folder"

_SOURCE_FILE = "_COPIED_FROM"
_OTHER_YEARS_PARTITION = "other"
_YEAR_PATTERN = r"[0-9]{4}"


@dataclass(frozen=True)
class YearPartitionedStar:
    """The tables of ``model`` under ``root``. Facts without a four-digit year share a fallback partition."""

    spark: SparkSession
    model: StarModel
    root: str
    year_column: str

    def exists(self) -> bool:
        """Return whether a complete copy exists, based on the fallback partition, which is written last."""
        success_marker = join_path(
            self._fact_folder,
            f"{YEAR_PARTITION_COLUMN}={_OTHER_YEARS_PARTITION}",
            "_SUCCESS",
        )
        return bool(glob_paths(self.spark, success_marker))

    def check_source(self, source: str) -> None:
        """Raise ``FileExistsError`` if the existing copy was made from a star other than ``source``."""
        copied_from = read_text(self.spark, join_path(self.root, _SOURCE_FILE))
        if copied_from not in (None, source):
            raise FileExistsError(
                f"{self.root} holds a copy of {copied_from}, not of {source}"
            )

    def copy_from(self, star: Star, source: str) -> None:
        """Copy the star at ``source`` unchanged, including invalid keys. A complete star is never overwritten."""
        if is_complete(self.spark, self.root):
            raise FileExistsError(f"{self.root} already holds a star")
        year = column(self.year_column)
        is_valid_year = year_partition_value(year) != _OTHER_YEARS_PARTITION
        valid_year_df = star.facts.filter(is_valid_year).withColumn(
            YEAR_PARTITION_COLUMN, year
        )
        with replacing_star(self.spark, self.model, self.root):
            write_text(self.spark, join_path(self.root, _SOURCE_FILE), source)
            run_concurrently(
                self.spark,
                partial(
                    write_table,
                    valid_year_df,
                    self.root,
                    self.model.fact_table,
                    partition_by=[YEAR_PARTITION_COLUMN],
                ),
                *(
                    partial(write_table, table.df, self.root, name)
                    for name, table in star.dimensions.items()
                ),
            )
            write_table(
                star.facts.filter(~is_valid_year),
                self._fact_folder,
                f"{YEAR_PARTITION_COLUMN}={_OTHER_YEARS_PARTITION}",
            )

    def replace_year(self, year: str, staged: SizedTable) -> Star:
        """Overwrite the year's partition with the facts in ``staged``, leaving other partitions untouched.

        Each staged row gets the lowest surrogate key for its natural key, and is dropped if it has no match
        in a listed dimension. Keys for new facts and new members of derived dimensions continue from the
        highest remaining keys. The operation is idempotent, and a rerun completes an interrupted attempt.
        """
        validate_year(year)
        model = self.model
        with replacing_star(self.spark, self.model, self.root), scratch_scope():
            listed_keys = {
                d.table: self._lowest_keys(d) for d in model.dimensions if not d.derived
            }
            matched = join_listed_dimensions(model, staged, listed_keys)
            derived_keys = {
                d.table: self._grow(d, matched.df)
                for d in model.dimensions
                if d.derived
            }
            facts_df = self.spark.read.parquet(self._fact_folder)
            retained_facts_df = facts_df.filter(F.col(YEAR_PARTITION_COLUMN) != year)
            new_facts_df = key_facts(
                model,
                matched,
                derived_keys,
                _next_key(retained_facts_df, model.fact_key),
            )
            write_table(
                new_facts_df, self._fact_folder, f"{YEAR_PARTITION_COLUMN}={year}"
            )
        return open_star(self.spark, model, self.root)

    @property
    def _fact_folder(self) -> str:
        return table_path(self.root, self.model.fact_table)

    def _lowest_keys(self, dimension: Dimension) -> SizedTable:
        return min_surrogate_keys(
            read_table(self.spark, self.root, dimension.table), dimension
        )

    def _grow(self, dimension: Dimension, matched_df: DataFrame) -> SizedTable:
        """Append new members to the dimension and return the lowest surrogate key for each natural key."""
        existing_keys = self._lowest_keys(dimension)
        start = _next_key(
            read_table(self.spark, self.root, dimension.table), dimension.key
        )
        new_members = derive_new_members(matched_df, existing_keys, dimension, start)
        if new_members.row_count:
            new_members.df.write.mode("append").parquet(
                table_path(self.root, dimension.table)
            )
        return existing_keys.plus(new_members)


def validate_year(year: str) -> None:
    """Raise ``ValueError`` unless the year has four digits, and therefore its own partition."""
    if not re.fullmatch(_YEAR_PATTERN, year):
        raise ValueError(f"not a year of four digits: {year!r}")


def year_partition_value(year: Column) -> Column:
    """Return the year if it has four digits, or the fallback partition value otherwise (including for null)."""
    year_str = year.cast("string")
    return F.when(year_str.rlike(rf"\A{_YEAR_PATTERN}\z"), year_str).otherwise(
        _OTHER_YEARS_PARTITION
    )


def min_surrogate_keys(members: DataFrame, dimension: Dimension) -> SizedTable:
    """Return the lowest surrogate key for each natural key in ``members``."""
    min_key = F.min(column(dimension.key)).alias(dimension.key)
    return materialize(members.groupBy(column(dimension.natural_key)).agg(min_key))


def derive_new_members(
    matched_df: DataFrame, known: SizedTable, dimension: Dimension, start: int
) -> SizedTable:
    """Return the derived dimension members in ``matched_df`` but not in ``known``, keyed from ``start``."""
    members_df = derive_members(matched_df, dimension)
    new_members_df = lookup(
        members_df, known, dimension.natural_key, "left_anti", match_nulls=True
    )
    return materialize(assign_surrogate_keys(new_members_df, dimension, start))


def _next_key(table: DataFrame, key: str) -> int:
    max_key = table.agg(F.max(column(key))).first()[0]
    return 0 if max_key is None else max_key + 1
