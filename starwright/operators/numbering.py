"""Row ids, dense keys, ranks and running totals without an unpartitioned window.

Sampled split points divide the sort order into ranges of roughly equal size, one per partition.
Per-range totals provide the offsets that convert a position within a range to a global position. A
row's range depends only on its own values, so a retried task numbers the same rows the same way and
no intermediate result has to be materialized.

Orderings are ascending with nulls last; negate a numeric column to sort it descending. Range bounds
use the full sort key, so a skewed leading value is spread over many partitions. The sort columns are
read three times, so inputs should be materialized, or cheap to derive from materialized tables.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from starwright.functions.cells import column, isin_integers, sum_or_zero
from starwright.operators.lookup import lookup
from starwright.session import get_shuffle_partitions
from starwright.sources.tables import SizedTable, materialize, measure

Ordering = Sequence[str | Column]

MIN_RANGE_BYTES_SETTING = "spark.starwright.leastRangeBytes"
DEFAULT_MIN_RANGE_BYTES = 2 * 1024 * 1024

# Each range is sorted in one task's memory, so a large table gets more ranges than shuffle partitions.
MOST_RANGE_BYTES = 256 * 1024 * 1024

_SAMPLE_ROWS_PER_RANGE = 100
_MAX_SAMPLE_ROWS = 1_000_000
# monotonically_increasing_id stores the row number within a partition in its lower 33 bits.
_TASK_ROW_MASK = 2**33 - 1


@dataclass(frozen=True)
class RangeBounds:
    """A sort order and the JSON-encoded lower bound of each range after the first."""

    order: Sequence[Column]
    cuts: Sequence[str] = ()

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``_range`` by binary search over the bounds, generating one comparison per step."""
        ranged_df = df.withColumns(
            {"_sort_key": _sort_key(self.order), "_range": F.lit(0)}
        )
        bounds_type = ArrayType(ranged_df.schema["_sort_key"].dataType)
        for step in reversed(range(len(self.cuts).bit_length())):
            midpoints = self.cuts[2**step - 1 :: 2 ** (step + 1)]
            midpoint = F.get(
                F.from_json(F.lit(f"[{','.join(midpoints)}]"), bounds_type), "_range"
            )
            in_upper_half = F.when(F.col("_sort_key") >= midpoint, 1).otherwise(0)
            ranged_df = ranged_df.withColumn(
                "_range", 2 * F.col("_range") + in_upper_half
            )
        return ranged_df.drop("_sort_key")

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition into one partition per range. The exchange preserves upstream parallelism."""
        return self.assign(df).repartitionById(len(self.cuts) + 1, "_range")

    def sort_order(self) -> list[Column]:
        return [sort_col.asc_nulls_last() for sort_col in self.order]

    def totals_before(self, df: DataFrame, weights: Sequence[Column]) -> list[Column]:
        """Return one offset column per integer weight: its sum over all ranges preceding the row's range."""
        if not self.cuts:
            return [F.lit(0).cast("bigint") for _ in weights]
        weight_sums = F.array(*(sum_or_zero(weight) for weight in weights))
        sums_by_range = dict(
            self.assign(df).groupBy("_range").agg(weight_sums).collect()
        )
        ordered_sums = [
            sums_by_range.get(range_id, [0] * len(weights))
            for range_id in range(len(self.cuts))
        ]
        offsets = (
            ", ".join(f"{n}L" for n in accumulate(sums, initial=0))
            for sums in zip(*ordered_sums)
        )
        return [F.expr(f"array({literals})[_range]") for literals in offsets]


def with_unique_ids(df: DataFrame, name: str) -> SizedTable:
    """Add a unique, non-negative id to each row without a shuffle. The ids may have gaps.

    The result is materialized because Spark could assign different ids on recomputation.
    """
    return materialize(df.select(F.monotonically_increasing_id().alias(name), "*"))


def with_dense_key(
    table: SizedTable,
    name: str,
    order_by: Ordering,
    start: int = 0,
    rows: DataFrame | None = None,
) -> DataFrame:
    """Add consecutive row numbers beginning at ``start`` as a new first column.

    If the ordering has no ties, the keys are independent of the input partitioning. ``rows`` may hold
    the same rows with extra, expensive columns; it is then numbered instead and read only once.
    """
    bounds = _sample_range_bounds(table, order_by)
    (row_offset,) = bounds.totals_before(table.df, [F.lit(1)])
    sorted_df = bounds.deal(table.df if rows is None else rows).sortWithinPartitions(
        *bounds.sort_order()
    )
    index_in_range = F.monotonically_increasing_id().bitwiseAND(_TASK_ROW_MASK)
    return sorted_df.select(
        (index_in_range + row_offset + start).alias(name), "*"
    ).drop("_range")


def with_running_totals(
    table: SizedTable, order_by: Ordering, weights: Mapping[str, Column]
) -> DataFrame:
    """Add a running total, including the current row, for each named integer column in ``weights``."""
    bounds = _sample_range_bounds(table, order_by)
    offsets = bounds.totals_before(table.df, list(weights.values()))
    window = (
        Window.partitionBy("_range")
        .orderBy(*bounds.sort_order())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.sum(weights[name]).over(window) + offset
        for name, offset in zip(weights, offsets)
    }
    return bounds.deal(table.df).withColumns(totals).drop("_range")


def with_rank(df: DataFrame, name: str, score: Column) -> DataFrame:
    """Add a rank by descending ``score``: 1 plus the number of higher-scoring rows, so ties share a rank.

    Only the distinct scores are sorted. ``df`` is read twice.
    """
    scored_df = df.withColumn("_score", score)
    score_counts = materialize(scored_df.groupBy("_score").count())
    ranks_df = with_running_totals(
        score_counts, [-F.col("_score")], {"at_or_above": F.col("count")}
    ).select("_score", (F.col("at_or_above") - F.col("count") + 1).alias(name))
    return lookup(
        scored_df, score_counts.derive(ranks_df), "_score", match_nulls=True
    ).drop("_score")


def range_bounds_at_ranks(
    table: SizedTable, order_by: Ordering, ranks: Sequence[int]
) -> RangeBounds:
    """Return range bounds at the given ascending, zero-based ranks. Only the boundary rows are collected."""
    order = _as_columns(order_by)
    if not ranks:
        return RangeBounds(order)
    boundary_df = with_dense_key(table, "_rank", order).filter(
        isin_integers("_rank", ranks)
    )
    keys_by_rank = dict(
        boundary_df.select("_rank", F.to_json(_sort_key(order))).collect()
    )
    return RangeBounds(
        order, [keys_by_rank[rank] for rank in ranks if rank in keys_by_rank]
    )


def with_file_numbers(scan_df: DataFrame, name: str) -> DataFrame:
    """Add the zero-based index of each row's input file, with files sorted by path."""
    paths = sorted(scan_df.inputFiles())
    paths_df = scan_df.sparkSession.createDataFrame(
        pa.table(
            {
                "_file": pa.array(paths, pa.string()),
                name: pa.array(range(len(paths)), pa.int32()),
            }
        )
    )
    # Spark formats URI schemes inconsistently, so join on the parent directory and file name only.
    file_numbers = measure(
        paths_df.withColumn("_file", F.substring_index("_file", "/", -2))
    )
    keyed_df = scan_df.withColumn(
        "_file", F.substring_index(F.input_file_name(), "/", -2)
    )
    return lookup(keyed_df, file_numbers, "_file").drop("_file")


def _as_columns(order_by: Ordering) -> list[Column]:
    return [column(key) if isinstance(key, str) else key for key in order_by]


def _sample_range_bounds(table: SizedTable, order_by: Ordering) -> RangeBounds:
    """Estimate range bounds from a sample. Sampling affects only partition balance, never the results."""
    order = _as_columns(order_by)
    spark = table.df.sparkSession
    min_range_bytes = int(
        spark.conf.get(MIN_RANGE_BYTES_SETTING, str(DEFAULT_MIN_RANGE_BYTES))
    )
    num_ranges = min(
        math.ceil(table.byte_count / min_range_bytes), get_shuffle_partitions(spark)
    )
    num_ranges = max(num_ranges, math.ceil(table.byte_count / MOST_RANGE_BYTES))
    if num_ranges < 2:
        return RangeBounds(order)
    fraction = (
        min(_SAMPLE_ROWS_PER_RANGE * num_ranges, _MAX_SAMPLE_ROWS, table.row_count)
        / table.row_count
    )
    sample_df = table.df.sample(fraction, seed=0).select(_sort_key(order).alias("key"))
    return RangeBounds(
        order,
        [
            bound
            for _, bound in sorted(
                _compute_split_points(sample_df, num_ranges).collect()
            )
        ],
    )


def _compute_split_points(sample_df: DataFrame, num_ranges: int) -> DataFrame:
    """Split a bounded sample evenly; return ``range`` and its minimum ``key`` as JSON for all but the first."""
    window = Window.partitionBy("_task").orderBy("key")
    single_partition_df = sample_df.repartition(1).withColumn(
        "_task", F.spark_partition_id()
    )
    ranged_df = single_partition_df.withColumn(
        "range", F.ntile(num_ranges).over(window)
    ).filter(F.col("range") > 1)
    return ranged_df.groupBy("range").agg(F.to_json(F.min("key")).alias("key"))


def _sort_key(order: Sequence[Column]) -> Column:
    """Build a struct sort key for the ordering. An is-null flag before each column sorts its nulls last."""
    fields = [expr for sort_col in order for expr in (sort_col.isNull(), sort_col)]
    return F.struct(*(field.alias(f"_{index}") for index, field in enumerate(fields)))
