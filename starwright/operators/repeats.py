"""Detect duplicate rows within and across loads, and record the first occurrence of each key."""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.cells import column, columns, nan_to_null
from starwright.operators.bloom import bloom_lookup
from starwright.operators.cleaning import SOURCE_ROWS_COLUMN, deduplicate_rows
from starwright.operators.key_index import KeyIndex, ScanStats
from starwright.operators.schema import create_literal_df
from starwright.session import run_concurrently
from starwright.sources.compaction import compact, is_compaction_due
from starwright.sources.scratch import scratch_scope
from starwright.sources.tables import materialize
from starwright.sources.versions import (
    VERSION_COLUMN,
    list_committed_versions,
    is_committed,
    read_increments,
    write_version,
)

log = logging.getLogger(__name__)

EARLIER_ID = "earlier_id"
EARLIER_LOAD = "earlier_load_no"
FIRST_ROWS = "first_rows"
READINGS = "readings"
OUTCOMES = "outcomes"

_SCAN_STATS_SCHEMA = ", ".join(f"{name} bigint" for name in asdict(ScanStats()))


def match_history(
    rows: DataFrame, id_column: str, index: KeyIndex, committed_versions: list[int]
) -> tuple[DataFrame, ScanStats]:
    """Deduplicate ``rows`` by key and look up each key in previously committed versions.

    Return one row per key, with its lowest id and ``source_rows`` count, along with the scan statistics.

    ``index`` must cover a table with unique keys. ``earlier_id`` and ``earlier_load_no`` come from the
    matching row in that table, or are null if the key is in none of the ``committed_versions``. Matching
    is null-safe and compares the actual key values, so hash collisions do not affect the result.
    """
    deduplicated_df = deduplicate_rows(rows, index.keys, lowest=id_column)
    if not committed_versions:
        null_id, null_load_no = (
            F.lit(None).cast(dtype)
            for dtype in (rows.schema[id_column].dataType, "int")
        )
        return (
            deduplicated_df.withColumns(
                {EARLIER_ID: null_id, EARLIER_LOAD: null_load_no}
            ),
            ScanStats(),
        )
    index.update(committed_versions)
    incoming = materialize(deduplicated_df)
    matches, scan_stats = index.search(incoming)
    log.info("%s: %s", index.table, scan_stats)
    history_cols = column(id_column).alias(EARLIER_ID), F.col(VERSION_COLUMN).alias(
        EARLIER_LOAD
    )
    history_df = matches.df.select(*columns(index.keys), *history_cols)
    return bloom_lookup(incoming.df, matches.derive(history_df), index.keys), scan_stats


@dataclass(frozen=True)
class DuplicateLog:
    """Per-row duplicate check results for all loads under ``root``. Rows are compared on ``keys``.

    A key's *first row* is the row with the lowest id in the earliest load containing that key. First rows
    are indexed, so a small load needs little I/O regardless of the size of the history. A load's outcomes
    are written last and are immutable. Loads must run one at a time, in ascending order, and ids must be
    unique within a load.
    """

    spark: SparkSession
    root: str
    keys: tuple[str, ...]
    id_column: str

    def finished_loads(self) -> list[int]:
        """Return the committed load numbers in ascending order."""
        return list_committed_versions(self.spark, self.root, OUTCOMES)

    def check(self, load_no: int, rows: DataFrame) -> None:
        """Classify each row of a load as new or duplicate and write the results.

        Do nothing if the load is already committed. Output from an incomplete attempt is overwritten.
        """
        committed_versions = self.finished_loads()
        if is_committed(load_no, committed_versions):
            return
        index = KeyIndex(self.spark, self.root, FIRST_ROWS, self.keys)
        row_id = column(self.id_column)
        rows = nan_to_null(rows.select(*columns(self.keys), row_id))
        store = partial(write_version, root=self.root, version=load_no)
        with scratch_scope():
            matched_df, scan_stats = match_history(
                rows, self.id_column, index, committed_versions
            )
            key_groups_df = materialize(matched_df).df
            is_new = F.isnull(EARLIER_LOAD)
            # Most keys are new and occur once, so only duplicate keys need to be joined back to the rows.
            duplicate_keys_df = key_groups_df.filter(
                ~is_new | (F.col(SOURCE_ROWS_COLUMN) > 1)
            ).select(
                *columns(self.keys),
                F.coalesce(EARLIER_ID, row_id).alias("_first_id"),
                EARLIER_LOAD,
            )
            scan_stats_df = create_literal_df(
                self.spark, [asdict(scan_stats)], _SCAN_STATS_SCHEMA
            )
            duplicate_lookup, *_ = run_concurrently(
                self.spark,
                partial(materialize, duplicate_keys_df),
                partial(
                    store,
                    key_groups_df.filter(is_new).select(*columns(rows.columns)),
                    name=FIRST_ROWS,
                ),
                partial(store, scan_stats_df, name=READINGS),
            )
            first_id = F.coalesce("_first_id", row_id)
            outcome = (
                F.when(~is_new, "earlier_load")
                .when(first_id != row_id, "same_load")
                .otherwise("new")
            )
            outcomes_df = bloom_lookup(rows, duplicate_lookup, self.keys).select(
                row_id,
                outcome.alias("outcome"),
                first_id.alias(f"first_{self.id_column}"),
                F.coalesce(EARLIER_LOAD, F.lit(load_no)).alias("first_load_no"),
            )
            store(outcomes_df, name=OUTCOMES)
        committed_versions.append(load_no)
        index.update(committed_versions)
        if is_compaction_due(len(committed_versions)):
            for name in (READINGS, OUTCOMES):
                compact(self.spark, self.root, name, committed_versions)

    def outcomes(self) -> DataFrame:
        """Return each row's id, ``load_no`` and ``outcome``, plus its first row's id and ``first_load_no``.

        The outcome is ``new`` for a first row, ``same_load`` for a duplicate in the same load as its
        first row, and ``earlier_load`` for a duplicate of a row from an earlier load.
        """
        return self._read(OUTCOMES)

    def readings(self) -> DataFrame:
        """Return scan statistics per load: how many stored files and rows its index lookup read."""
        return self._read(READINGS)

    def _read(self, name: str) -> DataFrame:
        rows = read_increments(self.spark, self.root, name, self.finished_loads())
        return rows.withColumnRenamed(VERSION_COLUMN, "load_no")
