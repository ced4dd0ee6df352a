"""Operators that remove sparse columns, empty rows and duplicate rows."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    DateType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

from starwright.functions.cells import (
    any_present,
    normalize_floats,
    column,
    columns,
    fingerprint,
    isin_integers,
    is_missing,
    nan_to_null,
    sum_or_zero,
)
from starwright.operators.bloom import bloom_filter_rows, split_by_bloom_filter
from starwright.operators.lookup import scanned_bytes
from starwright.operators.tallies import count_duplicate_values
from starwright.sources.tables import SizedTable, materialize, write_table

log = logging.getLogger(__name__)

SPARSE_PERCENT = 90
SOURCE_ROWS_COLUMN = "source_rows"
# Below this input size, a full shuffle is faster than prefiltering for duplicates.
LEAST_SIFTED_BYTES = 16 * 1024 * 1024
# Target number of rows that a task deduplicates in memory, regardless of table and split size.
SIFTED_ROWS_PER_TASK = 500_000

_HOT_KEY_TASK_FRACTION = 0.2
_FIXED_WIDTH_TYPES = (IntegralType, DateType, TimestampType, TimestampNTZType)


@dataclass(frozen=True)
class MissingValueStats:
    """A table's row count and the number of missing values in each column."""

    row_count: int
    missing: dict[str, int]

    def sparse_columns(self, threshold_pct: float = SPARSE_PERCENT) -> list[str]:
        """Return the columns that are at least ``threshold_pct`` percent missing; an empty table has none."""
        return [
            name
            for name, count in self.missing.items()
            if count > 0 and 100 * count >= threshold_pct * self.row_count
        ]


@dataclass(frozen=True)
class CleaningReport:
    """Summary of the columns and rows removed during cleaning."""

    input_rows: int
    dropped_columns: tuple[str, ...]
    empty_rows: int
    repeated_rows: int
    kept_rows: int


@dataclass(frozen=True)
class CleanedTable:
    """Cleaned rows, where ``source_rows`` holds the number of input rows that each one represents."""

    df: DataFrame
    input_rows: int
    dropped_columns: tuple[str, ...]

    def with_rows(self, df: DataFrame) -> CleanedTable:
        """Return a copy that wraps ``df``, the result of a one-to-one transform such as translation or casting."""
        return CleanedTable(df, self.input_rows, self.dropped_columns)

    def store(self, root: str, name: str) -> tuple[SizedTable, CleaningReport]:
        """Write the rows and report what was removed, without another pass over the input."""
        stored = write_table(
            self.df,
            root,
            name,
            metrics={SOURCE_ROWS_COLUMN: sum_or_zero(SOURCE_ROWS_COLUMN)},
        )
        non_empty_rows = stored.metrics[SOURCE_ROWS_COLUMN]
        report = CleaningReport(
            input_rows=self.input_rows,
            dropped_columns=self.dropped_columns,
            empty_rows=self.input_rows - non_empty_rows,
            repeated_rows=non_empty_rows - stored.row_count,
            kept_rows=stored.row_count,
        )
        log.info("%s: %s", name, report)
        return stored, report


def compute_missing_stats(
    df: DataFrame, cells: Sequence[str] | None = None
) -> MissingValueStats:
    """Count the missing values in the ``cells`` columns (default: all) in a single aggregation."""
    cells = df.columns if cells is None else cells
    row_count, *missing_counts = df.agg(
        F.count("*"), *(F.count_if(is_missing(df, c)) for c in cells)
    ).first()
    return MissingValueStats(row_count, dict(zip(cells, missing_counts)))


def drop_sparse_columns(
    df: DataFrame,
    cells: Sequence[str] | None = None,
    threshold_pct: float = SPARSE_PERCENT,
) -> tuple[DataFrame, MissingValueStats]:
    """Drop the columns that are at least ``threshold_pct`` percent missing, and also return the statistics.

    The output schema depends on the data, so this triggers a Spark job.
    """
    stats = compute_missing_stats(df, cells)
    return df.drop(*stats.sparse_columns(threshold_pct)), stats


def drop_empty_rows(df: DataFrame, cells: Sequence[str] | None = None) -> DataFrame:
    """Drop the rows that have no value in any of the ``cells`` columns (default: all)."""
    return df.filter(any_present(df, df.columns if cells is None else cells))


def drop_missing(
    df: DataFrame, cells: Sequence[str], threshold_pct: float = SPARSE_PERCENT
) -> tuple[DataFrame, MissingValueStats]:
    """Null out the sparse columns among ``cells``, then drop the rows left without a value.

    Sparse columns stay in the schema as nulls, so that a declared schema still applies.
    """
    dense_df, stats = drop_sparse_columns(df, cells, threshold_pct)
    non_empty_df = drop_empty_rows(
        nan_to_null(dense_df), [name for name in cells if name in dense_df.columns]
    )
    output_cols = [
        (
            column(field.name)
            if field.name in dense_df.columns
            else F.lit(None).cast(field.dataType).alias(field.name)
        )
        for field in df.schema
    ]
    return non_empty_df.select(*output_cols), stats


def deduplicate_rows(
    df: DataFrame,
    cells: Sequence[str] | None = None,
    lowest: str | None = None,
    most_rows: int | None = None,
) -> DataFrame:
    """Deduplicate on the ``cells`` columns, recording each group's row count in ``source_rows``.

    Missing values compare equal. The column named by ``lowest`` keeps its minimum; other columns
    are dropped. Duplicates are aggregated map-side, so a very large group does not cause skew.

    For a large stored table with a flat schema, a job first counts the row fingerprints. Rows with a
    unique fingerprint skip the shuffle; only duplicate candidates are shuffled and compared. The task
    count of both steps scales with the table, and only hot keys are aggregated map-side.
    ``most_rows``, a known upper bound on the row count, avoids a count job to choose the task count.
    """
    cells = df.columns if cells is None else cells
    min_cols = [lowest] if lowest else []

    def aggregate_duplicates(input_df: DataFrame, *partition_cols: str) -> DataFrame:
        min_aggs = (F.min(column(name)).alias(name) for name in min_cols)
        return input_df.groupBy(*partition_cols, *columns(cells)).agg(
            *min_aggs, F.count("*").alias(SOURCE_ROWS_COLUMN)
        )

    if not _should_prefilter(df):
        return aggregate_duplicates(nan_to_null(df))
    hashed_df = normalize_floats(df).withColumn("_mark", fingerprint(cells))
    row_hash = F.col("_mark")
    most_rows = df.count() if most_rows is None else most_rows
    duplicate_counts_df = materialize(
        count_duplicate_values(hashed_df.select(row_hash), most_rows)
    ).df
    num_tasks, hot_keys = _plan_dedup_tasks(duplicate_counts_df)
    is_hot = isin_integers("_mark", hot_keys)
    candidate_df, unique_df = split_by_bloom_filter(
        hashed_df.filter(~is_hot), duplicate_counts_df.select(row_hash), row_hash
    )
    # The fingerprint does not compress, so recompute it instead of shuffling it.
    shuffled_df = candidate_df.drop("_mark").repartition(num_tasks, fingerprint(cells))
    deduped_df = aggregate_duplicates(
        shuffled_df.withColumn("_mark", fingerprint(cells)), "_mark"
    ).drop("_mark")
    # Put the long scan tasks first in the union, so that the short aggregation tasks fill idle cores.
    result_df = unique_df.select(
        *columns([*cells, *min_cols]), F.lit(1).alias(SOURCE_ROWS_COLUMN)
    ).union(deduped_df)
    return (
        result_df.union(aggregate_duplicates(hashed_df.filter(is_hot)))
        if hot_keys
        else result_df
    )


def clean(
    df: DataFrame,
    cells: Sequence[str] | None = None,
    id_column: str | None = None,
    threshold_pct: float = SPARSE_PERCENT,
) -> CleanedTable:
    """Null out sparse columns, drop empty rows, then deduplicate, keeping each group's lowest id.

    Only the ``cells`` columns are considered, by default all columns except the id.
    """
    if cells is None:
        cells = [name for name in df.columns if name != id_column]
    non_empty_df, stats = drop_missing(df, cells, threshold_pct)
    return CleanedTable(
        deduplicate_rows(
            non_empty_df, cells, lowest=id_column, most_rows=stats.row_count
        ),
        stats.row_count,
        tuple(stats.sparse_columns(threshold_pct)),
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *, last: bool = False
) -> DataFrame:
    """Return the first (or last) row for each key, with the key's row count in ``source_rows``.

    This uses an aggregation rather than a window, so each task shuffles a single row per key.
    Aggregating whole rows makes Spark sort each task's entire input. For a large stored table ordered
    by an integer, date or timestamp, a job therefore first finds each key's minimum (or maximum),
    and only the rows that may have that value are sorted.
    """
    value_cols = [name for name in df.columns if name not in keys]
    agg_fn = F.max_by if last else F.min_by
    row_struct = F.struct(*columns(value_cols)).alias("_row")
    sort_key = F.struct(*columns(order_by)).alias("_order")
    if _should_prefilter(df) and isinstance(
        df.select(column(order_by[0])).schema[0].dataType, _FIXED_WIDTH_TYPES
    ):
        order_col = column(order_by[0])
        best_value = (
            F.max(order_col)
            if last
            else F.when(F.count(order_col) == F.count("*"), F.min(order_col))
        )
        by_key = df.groupBy(*columns(keys))
        key_stats = materialize(
            by_key.agg(best_value.alias("_best"), F.count("*").alias("_rows"))
        )
        candidate_df = bloom_filter_rows(
            df.withColumn("_best", order_col),
            key_stats.df,
            fingerprint([*keys, "_best"]),
        )
        # Stats rows have a null sort key, so they are never selected and only supply the key's row count.
        input_df = candidate_df.select(
            *columns(keys), row_struct, sort_key
        ).unionByName(key_stats.df.drop("_best"), True)
        row_count = sum_or_zero("_rows")
    else:
        input_df = df.select(*columns(keys), row_struct, sort_key)
        row_count = F.count("*")
    selected_df = input_df.groupBy(*columns(keys)).agg(
        agg_fn("_row", "_order").alias("_row"), row_count.alias(SOURCE_ROWS_COLUMN)
    )
    return selected_df.select(
        *(
            column(name) if name in keys else F.col("_row")[name].alias(name)
            for name in df.columns
        ),
        SOURCE_ROWS_COLUMN,
    )


def _plan_dedup_tasks(duplicate_counts_df: DataFrame) -> tuple[int, list[int]]:
    """Return the deduplication task count and the hot keys: fingerprints that fill at least a fifth of a task."""
    is_hot = F.col("count") >= _HOT_KEY_TASK_FRACTION * SIFTED_ROWS_PER_TASK
    candidate_count, hot_keys = duplicate_counts_df.agg(
        sum_or_zero(F.when(~is_hot, F.col("count"))),
        F.collect_list(F.when(is_hot, F.col("_mark"))),
    ).first()
    num_tasks = math.ceil(candidate_count / SIFTED_ROWS_PER_TASK)
    return (
        max(
            num_tasks, duplicate_counts_df.sparkSession.sparkContext.defaultParallelism
        ),
        hot_keys,
    )


def _should_prefilter(df: DataFrame) -> bool:
    is_flat = all(isinstance(field.dataType, AtomicType) for field in df.schema)
    return is_flat and not df.isStreaming and scanned_bytes(df) >= LEAST_SIFTED_BYTES
