"""Incremental loading of a star schema in numbered loads, with stable surrogate keys."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.operators.lookup import fits_broadcast, lookup
from starwright.operators.star import (
    Dimension,
    IncompleteStarError,
    Star,
    StarModel,
    derive_members,
    key_facts,
    assign_surrogate_keys,
    join_listed_dimensions,
)
from starwright.session import run_concurrently
from starwright.sources.compaction import compact, is_compaction_due
from starwright.sources.files import join_path, read_text, write_text
from starwright.sources.manifests import read_manifest
from starwright.sources.scratch import scratch_scope
from starwright.sources.tables import SizedTable, materialize, measure
from starwright.sources.versions import (
    VERSION_COLUMN,
    list_committed_versions,
    is_committed,
    read_increments,
    write_version,
)

PENDING_ROWS_TABLE = "waiting_rows"
ARRIVAL_LOAD_COLUMN = "arrival_load_no"

_SIZES_FILE = "_SIZES"


@dataclass(frozen=True)
class GrowingStar:
    """The tables of ``model``, stored under ``root`` with one ``version=N`` directory per load.

    A load writes new dimension members first and facts last; writing the facts commits it.
    Partial output from a failed load is invisible to readers and is overwritten on retry.
    Loads must run one at a time and in ascending order.

    Each committed load records the table sizes, so the next one does not recount stored data. It only
    scans the dimensions for the members that its own rows reference. Every twentieth load also
    compacts small files, which bounds the number of files a reader opens.

    Late-arriving dimension members are supported: a row with no match in a listed dimension is held in
    ``waiting_rows`` and becomes a fact in the load that adds its member, so arrival order does not matter.
    Rows carry the ``arrival_load_no`` that delivered them, which a model may keep as a fact column.
    """

    spark: SparkSession
    model: StarModel
    root: str

    def finished_loads(self) -> list[int]:
        """Return the committed load numbers in ascending order."""
        return list_committed_versions(self.spark, self.root, self.model.fact_table)

    def has_load(self, load_no: int) -> bool:
        """Return whether the load is committed. Raise if it is uncommitted and out of order."""
        return is_committed(load_no, self.finished_loads())

    def append(
        self, load_no: int, staged: SizedTable, listed_members: Mapping[str, DataFrame]
    ) -> None:
        """Append the facts in ``staged`` and any new members; do nothing if the load is already committed.

        ``listed_members`` maps the table names of listed dimensions to incoming members. After the first
        load, a dimension may be omitted. A derived dimension only gains values that have a fact. New surrogate
        keys continue from the existing ones. ``staged`` is read several times and should be materialized.
        """
        committed_loads = self.finished_loads()
        if is_committed(load_no, committed_loads):
            return
        if not committed_loads and read_manifest(self.spark, self.root).number:
            raise FileExistsError(
                f"{self.root} holds a published star; load into another folder"
            )
        stored_tables = self._tables(committed_loads)
        table_sizes = {
            name: (table.row_count, table.byte_count)
            for name, table in stored_tables.items()
        }

        def write_increment(table_name: str, rows: DataFrame) -> SizedTable:
            increment = write_version(rows, self.root, table_name, load_no)
            row_count, byte_count = table_sizes.get(table_name, (0, 0))
            table_sizes[table_name] = (
                row_count + increment.row_count,
                byte_count + increment.byte_count,
            )
            return increment

        def insert_new_members(
            dimension: Dimension, incoming_df: DataFrame, existing: SizedTable | None
        ) -> SizedTable:
            """Write the incoming members missing from ``existing``, and return the existing and new members."""
            if existing is None:
                return write_increment(
                    dimension.table, assign_surrogate_keys(incoming_df, dimension)
                )
            new_df = lookup(
                incoming_df,
                existing,
                dimension.natural_key,
                "left_anti",
                match_nulls=True,
            )
            inserted = write_increment(
                dimension.table,
                assign_surrogate_keys(
                    new_df, dimension, stored_tables[dimension.table].row_count
                ),
            )
            return existing.derive(existing.df.drop(VERSION_COLUMN)).plus(inserted)

        def load_derived_dimension(
            matched_df: DataFrame, dimension: Dimension
        ) -> SizedTable:
            natural_keys_df = derive_members(matched_df, dimension)
            existing = stored_tables.get(dimension.table)
            if existing is not None and not fits_broadcast(existing):
                distinct_keys = materialize(natural_keys_df)
                natural_keys_df = distinct_keys.df
                existing = _semi_join_members(distinct_keys, dimension, existing)
            return insert_new_members(dimension, natural_keys_df, existing)

        with scratch_scope():
            existing_dims = {
                d: stored_tables.get(d.table)
                for d in self.model.dimensions
                if not d.derived
            }
            updated_dims = {
                d: insert_new_members(d, listed_members[d.table], existing_dims[d])
                for d in existing_dims
                if not committed_loads or d.table in listed_members
            }
            batch = staged.derive(
                staged.df.withColumn(ARRIVAL_LOAD_COLUMN, F.lit(load_no))
            )
            last_replay_load = self._waiting_since(committed_loads)
            if stored_tables and any(
                updated_dims[d].row_count > existing_dims[d].row_count
                for d in updated_dims
            ):
                if (
                    replayed := self._rows_to_replay(
                        committed_loads, existing_dims | updated_dims
                    )
                ) is not None:
                    batch, last_replay_load = batch.plus(replayed), load_no
            pruned_dims = {
                d: _prune_dimension(batch.df, d, table)
                for d, table in (existing_dims | updated_dims).items()
            }
            matched = join_listed_dimensions(
                self.model, batch, {d.table: table for d, table in pruned_dims.items()}
            )

            derived_dims = [d for d in self.model.dimensions if d.derived]
            _, *derived_tables = run_concurrently(
                self.spark,
                partial(
                    self._hold,
                    _find_unmatched_rows(batch.df, pruned_dims),
                    load_no,
                    last_replay_load,
                ),
                *(
                    partial(load_derived_dimension, matched.df, dimension)
                    for dimension in derived_dims
                ),
            )
            derived_members = {
                dimension.table: table
                for dimension, table in zip(derived_dims, derived_tables)
            }
            next_fact_key = (
                stored_tables[self.model.fact_table].row_count if stored_tables else 0
            )
            write_increment(
                self.model.fact_table,
                key_facts(self.model, matched, derived_members, next_fact_key),
            )
        write_text(self.spark, self._sizes_path(load_no), json.dumps(table_sizes))
        if is_compaction_due(len(committed_loads) + 1):
            self.compact()

    def compact(self) -> None:
        """Compact the small files of all committed loads. Active readers are unaffected."""
        table_names = (*self._table_names(), PENDING_ROWS_TABLE)
        compact_table = partial(
            compact, self.spark, self.root, versions=self.finished_loads()
        )
        run_concurrently(
            self.spark, *(partial(compact_table, name) for name in table_names)
        )

    def waiting(self) -> DataFrame:
        """Return the staged rows still pending a dimension member as of the last committed load."""
        return self._read_waiting(self._waiting_versions(self.finished_loads()))

    def open(self) -> Star:
        """Return the star schema as of the last committed load.

        Facts include their ``load_no``. Members include the load that added them as ``<table>_load_no``.
        """
        committed_loads = self.finished_loads()
        if not committed_loads:
            raise IncompleteStarError(f"no finished load under {self.root}")
        stored_tables = self._tables(committed_loads)
        facts_df = stored_tables.pop(self.model.fact_table).df.withColumnRenamed(
            VERSION_COLUMN, "load_no"
        )
        dimensions = {
            name: table.derive(
                table.df.withColumnRenamed(VERSION_COLUMN, f"{name}_load_no")
            )
            for name, table in stored_tables.items()
        }
        return Star(self.model, facts_df, dimensions)

    def _tables(self, loads: list[int]) -> dict[str, SizedTable]:
        """Read all tables as of the given loads, computing sizes only if the last load did not record them."""
        if not loads:
            return {}
        recorded_sizes = json.loads(
            read_text(self.spark, self._sizes_path(loads[-1])) or "{}"
        )
        tables = {}
        for name in self._table_names():
            versions = sorted(
                set(loads).intersection(
                    list_committed_versions(self.spark, self.root, name)
                )
            )
            df = read_increments(self.spark, self.root, name, versions)
            tables[name] = (
                SizedTable(df, *recorded_sizes[name])
                if name in recorded_sizes
                else measure(df)
            )
        return tables

    def _table_names(self) -> list[str]:
        return [
            self.model.fact_table,
            *(dimension.table for dimension in self.model.dimensions),
        ]

    def _rows_to_replay(
        self, loads: list[int], members: Mapping[Dimension, SizedTable]
    ) -> SizedTable | None:
        """Return all pending rows if any now matches every dimension, else None. The check reads only join keys."""
        if not (versions := self._waiting_versions(loads)):
            return None
        matched_df = pending_df = self._read_waiting(versions)
        for dimension, table in members.items():
            matched_df = _join_members(
                matched_df, dimension, table, "left_semi", pending_df
            )
        return None if matched_df.isEmpty() else measure(pending_df)

    def _hold(
        self, rows: DataFrame, load_no: int, last_replay_load: int | None
    ) -> None:
        """Write a load's pending rows. They add to earlier versions, or supersede them if the load replayed those."""
        write_version(rows, self.root, PENDING_ROWS_TABLE, load_no)
        write_text(
            self.spark, self._waiting_note(load_no), json.dumps(last_replay_load)
        )

    def _waiting_since(self, loads: list[int]) -> int | None:
        """Return the most recent load that replayed the pending rows, or None."""
        return json.loads(
            loads and read_text(self.spark, self._waiting_note(loads[-1])) or "null"
        )

    def _waiting_versions(self, loads: list[int]) -> list[int]:
        last_replay_load = self._waiting_since(loads)
        versions = set(
            list_committed_versions(self.spark, self.root, PENDING_ROWS_TABLE)
        )
        return [
            load
            for load in loads
            if load in versions
            and (last_replay_load is None or load >= last_replay_load)
        ]

    def _read_waiting(self, versions: list[int]) -> DataFrame:
        return read_increments(
            self.spark, self.root, PENDING_ROWS_TABLE, versions
        ).drop(VERSION_COLUMN)

    def _waiting_note(self, load_no: int) -> str:
        return join_path(self.root, PENDING_ROWS_TABLE, "_since", str(load_no))

    def _sizes_path(self, load_no: int) -> str:
        return join_path(
            self.root, self.model.fact_table, f"{VERSION_COLUMN}={load_no}", _SIZES_FILE
        )


def _find_unmatched_rows(
    staged_df: DataFrame, members: Mapping[Dimension, SizedTable]
) -> DataFrame:
    """Return the staged rows that have no matching member in at least one dimension."""
    unmatched_df = staged_df.limit(0)
    matched_df = staged_df
    for dimension, table in members.items():
        unmatched_df = unmatched_df.union(
            _join_members(matched_df, dimension, table, "left_anti", staged_df)
        )
        matched_df = _join_members(matched_df, dimension, table, "left_semi", staged_df)
    return unmatched_df


def _join_members(
    rows: DataFrame,
    dimension: Dimension,
    members: SizedTable,
    how: str,
    source: DataFrame,
) -> DataFrame:
    return lookup(
        rows,
        members,
        {dimension.source_column: dimension.natural_key},
        how,
        keys_from=source,
    )


def _prune_dimension(
    staged_df: DataFrame, dimension: Dimension, members: SizedTable
) -> SizedTable:
    """Filter a dimension to the members the staged rows reference, unless it is small enough to broadcast."""
    if fits_broadcast(members):
        return members
    return _semi_join_members(
        materialize(derive_members(staged_df, dimension)), dimension, members
    )


def _semi_join_members(
    natural_keys: SizedTable, dimension: Dimension, members: SizedTable
) -> SizedTable:
    return materialize(
        lookup(
            members.df,
            natural_keys,
            dimension.natural_key,
            "left_semi",
            match_nulls=True,
        )
    )
