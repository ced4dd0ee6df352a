"""Approximate column profiling, for when shuffling every distinct value is too expensive.

Each task emits a few fixed-size sketches. These are merged in two stages, so that no single task
receives the sketches of all the others.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.functions.cells import column, columns, nan_to_null
from starwright.operators.profiling import unpivot_cells

_MERGE_SHARDS = 128
# 2**14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14
# A frequency sketch that tracks n values has a maximum error of 3.5 / n of the row count.
_FREQUENCY_ERROR_FACTOR = 3.5


def approx_distinct_counts(
    df: DataFrame, column_names: Sequence[str], by: str
) -> DataFrame:
    """Estimate each column's distinct count, per value of ``by`` and overall.

    Missing values count as one distinct value. Returns ``column_name``, ``overall``, ``by``, the
    exact ``row_count`` and ``approx_distinct``.
    """
    # The sketch ignores nulls and empty strings, so hash the values first to have them counted.
    hashed = nan_to_null(df).select(
        column(by).alias("group"),
        *(
            F.xxhash64(column(name)).alias(f"hash_{index}")
            for index, name in enumerate(column_names)
        ),
    )
    hash_columns = [f"hash_{index}" for index in range(len(column_names))]
    shard_sketches = hashed.groupBy("group", _shard_id()).agg(
        F.count("*").alias("row_count"),
        *(F.hll_sketch_agg(c, _HLL_PRECISION).alias(c) for c in hash_columns),
    )
    merge_aggs = [
        F.sum("row_count").alias("row_count"),
        *(F.hll_union_agg(c).alias(c) for c in hash_columns),
    ]
    group_sketches = shard_sketches.groupBy("group").agg(*merge_aggs)
    overall_placeholder = df.sparkSession.range(1, numPartitions=1).select(
        F.lit(True).alias("overall"), F.lit(0).cast("bigint").alias("row_count")
    )
    with_overall = (
        group_sketches.withColumn("overall", F.explode(F.lit([False, True])))
        .withColumn("group", F.when(~F.col("overall"), F.col("group")))
        .unionByName(overall_placeholder, allowMissingColumns=True)
        .groupBy("overall", "group")
        .agg(*merge_aggs)
    )
    estimates = [
        F.hll_sketch_estimate(c).alias(name)
        for c, name in zip(hash_columns, column_names)
    ]
    return with_overall.unpivot(
        ["overall", "group", "row_count"], estimates, "column_name", "approx_distinct"
    ).select(
        "column_name",
        "overall",
        F.col("group").alias(by),
        "row_count",
        "approx_distinct",
    )


def approx_frequent_values(
    df: DataFrame,
    column_names: Sequence[str],
    min_support: float = 0.01,
    error: float = 0.001,
) -> DataFrame:
    """Find the values that make up at least ``min_support`` of each column's non-null values.

    ``approx_count`` is accurate to within ``error`` times the column's ``present_rows``. Values whose
    frequency is more than ``2 * error`` below ``min_support`` are never returned.
    """
    max_items_tracked = math.ceil(2 * _FREQUENCY_ERROR_FACTOR / error)
    threshold = min_support - error
    shard_sketches = (
        unpivot_cells(df, column_names)
        .filter(F.col("cell_value").isNotNull())
        .groupBy("column_name", _shard_id())
        .agg(
            F.count("*").alias("present_rows"),
            F.expr(f"approx_top_k_accumulate(cell_value, {max_items_tracked})").alias(
                "sketch"
            ),
        )
    )
    top_k = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}),"
        f" {math.ceil(1 / (threshold - error))})"
    )
    return (
        shard_sketches.groupBy("column_name")
        .agg(F.sum("present_rows").alias("present_rows"), top_k.alias("top"))
        .select(
            "column_name",
            F.inline("top").alias("cell_value", "approx_count"),
            "present_rows",
        )
        .filter(F.col("approx_count") >= threshold * F.col("present_rows"))
    )


def approx_quantiles(
    df: DataFrame, column_names: Sequence[str], num_bins: int, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the cut points that split each numeric column into ``num_bins`` equal-frequency bins.

    Each cut point is within ``rank_error`` of its true rank. Returns ``column_name``, a 1-based
    ``cut_no``, ``approx_value`` and the exact ``value_count``. Each shard is summarized by evenly
    spaced quantiles, which are then merged, weighted by shard size.
    """
    num_points = num_bins * math.ceil(1 / (rank_error * num_bins))
    midpoints = F.expr(
        f"array({', '.join(f'{(i + 0.5) / num_points}D' for i in range(num_points))})"
    )
    values = df.unpivot(
        [], [c.cast("double") for c in columns(column_names)], "column_name", "value"
    )
    summaries = (
        values.filter(~F.isnan("value") & F.col("value").isNotNull())
        .groupBy("column_name", _shard_id())
        .agg(
            F.percentile_approx("value", midpoints, math.ceil(4 / rank_error)).alias(
                "points"
            ),
            F.count("*").alias("weight"),
        )
    )
    column_window = Window.partitionBy("column_name")
    merged = summaries.select(
        "column_name", "weight", F.explode("points").alias("value")
    ).withColumns(
        {
            "up_to": F.sum("weight").over(column_window.orderBy("value")),
            "value_count": F.call_function(
                "div", F.sum("weight").over(column_window), F.lit(num_points)
            ),
        }
    )
    return (
        merged.withColumn(
            "cut_no", F.explode(F.sequence(F.lit(1), F.lit(num_bins - 1)))
        )
        .filter(
            F.col("up_to")
            >= F.col("value_count") * F.col("cut_no") * (num_points // num_bins)
        )
        .groupBy("column_name", "cut_no")
        .agg(
            F.min("value").alias("approx_value"),
            F.max("value_count").alias("value_count"),
        )
    )


def _shard_id() -> Column:
    return (F.spark_partition_id() % _MERGE_SHARDS).alias("shard")
